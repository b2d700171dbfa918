"""Readers and writers: Parquet tables, CSV and text files, topics, reports."""
