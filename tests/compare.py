"""Order-insensitive row comparisons, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"got {got!r:.400}, expected {want!r:.400}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of the DuckDB query."""
    connection = connect_duckdb(data_dir)
    duckdb_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in connection.execute(f"DESCRIBE {query}").fetchall()
    ]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_schema
    ]
    assert_same_rows(actual_df, connection.execute(query).fetchall())


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors cannot misalign the compared rows."""
    row_tuples = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    columns = list(zip(*row_tuples))
    column_order = sorted(
        range(len(columns)),
        key=lambda i: any(isinstance(value, float) for value in columns[i]),
    )
    return sorted(
        row_tuples, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
