"""Dashboard tables, data quality audits, approximate metrics and feature datasets for data science."""
