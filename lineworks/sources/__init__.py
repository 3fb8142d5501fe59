"""Readers and writers for Parquet directories, CSV exports, catalog tables and JDBC databases."""
