"""Readers and writers: Parquet tables, JDBC tables and incoming file streams."""
