"""Operators that prepare LLM training data: scoring, deduplication, mixing, tokenisation and search.

Documents are DataFrames with the columns ``doc_id`` (an integer) and ``text``. Operators ignore all other columns,
regardless of name, and those that filter or repeat documents pass all columns through unchanged.
"""
