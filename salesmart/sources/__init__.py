"""Readers and writers: raw feeds, CSV, Parquet, JDBC, views and datasets kept by batch."""
