"""Readers and writers: parquet tables, CSV extracts, JDBC, topics and files."""
