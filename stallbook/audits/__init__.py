"""Data quality checks for a dump, and comparisons against an earlier dump."""
