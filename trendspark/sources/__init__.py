"""Readers and writers: Parquet/ORC tables, headed CSV files, multi-line JSON documents."""
