"""Readers and writers: Parquet files, the catalog snapshot tables and JDBC."""
