"""Structured Streaming jobs that incrementally update report metrics between full extracts."""
