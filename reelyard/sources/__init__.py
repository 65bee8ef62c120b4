"""Readers for delimited text folders, line archives and typed Parquet tables."""
