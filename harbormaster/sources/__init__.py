"""Readers and writers: Parquet tables, header CSV and JSON documents."""
