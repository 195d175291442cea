"""Readers and writers: landing zone, curated Parquet, catalog tables, CSV."""
