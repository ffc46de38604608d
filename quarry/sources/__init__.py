"""Readers and writers: Parquet tables, landed delimited files, databases."""
