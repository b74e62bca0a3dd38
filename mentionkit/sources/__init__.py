"""Readers and writers: the raw input tables, delimited files, Parquet datasets and JSON exports."""
