"""Readers and writers for the input feeds, the raw JSON directory and Parquet tables."""
