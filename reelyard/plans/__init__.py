"""Batch pipelines for the data lake: landing, ingestion, build, export, extract and incremental maintenance."""
