"""Tests that every query expressible in SQL returns the same rows as its reference SQL statement."""

from __future__ import annotations

import importlib

import pytest

from reelyard.plans import queries as flows
from tests.compare import assert_matches_sql

# SQL statements are matched to queries by name, except for these shared statements, which are mapped explicitly.
_SHARED = {
    "SCIFI_FROM_FOLDERS": [flows.build_genre_table, flows.export_genre_text],
    "SCIFI_FROM_TYPED_TABLES": [flows.export_genre_json],
}


def _cases():
    for package in ("operators", "plans", "reports", "streaming", "models"):
        queries = importlib.import_module(f"reelyard.{package}.queries")
        for name, statement in vars(
            importlib.import_module(f"reelyard.{package}.queries_sql")
        ).items():
            if name.isupper() and not name.startswith("_"):
                for query in _SHARED.get(name) or [getattr(queries, name.lower())]:
                    yield pytest.param(query, statement, id=query.__name__)


pytestmark = pytest.mark.parametrize(("query", "statement"), list(_cases()))


def test_matches_sql_on_realistic_data(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_matches_sql_on_edge_cases_and_skewed_data_without_broadcasts(
    spark, odd_dir, large_scale_plans, query, statement
):
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), statement, empty_dir)
