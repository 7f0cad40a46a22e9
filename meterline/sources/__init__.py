"""Readers and writers: Parquet tables, CSV, paged JSON, topics and catalog tables."""
