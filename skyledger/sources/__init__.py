"""Readers and writers: Parquet tables, raw JSON payload files, JDBC and the weather API."""
