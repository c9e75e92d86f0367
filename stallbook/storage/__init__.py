"""Parquet tables that support safe overwrites on any Spark-compatible file system."""
