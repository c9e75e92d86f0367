"""Readers for marketplace data: raw CSV extracts and Parquet dumps."""
