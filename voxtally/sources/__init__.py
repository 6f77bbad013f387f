"""Readers and writers: Parquet tables, CSV files, text files, topics, JDBC."""
