"""Incrementally ingest raw text files into Parquet tables, each file exactly once.

Each call loads only unprocessed files, so the jobs are safe to rerun at any time. An
interrupted load is completed by the next call.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelyard.functions.text import relative_path
from reelyard.functions.times import epoch_year
from reelyard.lake import Lake
from reelyard.operators.films import is_valid_rating
from reelyard.paths import LakePath
from reelyard.session import create_small_df
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sinks.tables import AppendTable, LoadDirectory
from reelyard.sources import layouts
from reelyard.sources.delimited import TextLayout, inspect_lines, parse_lines
from reelyard.sources.lines import read_lines
from reelyard.streaming.runner import watch_folder

STATUS_OK = "ok"
_LOADED_FILES_SCHEMA = "file_name string, run_no int"

# Valid range for rating timestamps in epoch seconds: the years 1970 to 2099.
_MIN_EPOCH_SECONDS = 0
_MAX_EPOCH_SECONDS = 4_102_444_799


@dataclass(frozen=True)
class IngestResult:
    """All lines ingested so far with their ``status``, plus the accepted and quarantined subsets."""

    lines: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Assign each movie line a ``status``: ``malformed``, ``bad_id`` or ``ok``."""
    return _validate(
        lines, layouts.MOVIES_QUOTED, {"bad_id": col("movie_id").isNotNull()}
    )


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Assign each rating line a ``status``: ``malformed``, ``bad_id``, ``bad_rating``, ``bad_time`` or ``ok``."""
    rules = {
        "bad_id": col("user_id").isNotNull() & col("movie_id").isNotNull(),
        "bad_rating": is_valid_rating(),
        "bad_time": col("rated_epoch").between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
    }
    return _validate(lines, layouts.RATINGS_QUOTED, rules).withColumn(
        "rating_year", epoch_year(col("rated_epoch"))
    )


def _validate(
    lines: DataFrame, layout: TextLayout, rules: dict[str, Column]
) -> DataFrame:
    """Set ``status`` to the first failed rule. Keep parsed fields for valid lines and raw text for invalid ones."""
    status = when(col("malformed"), "malformed")
    for reason, condition in rules.items():
        status = status.when(~condition.eqNullSafe(True), reason)
    is_valid = col("status") == STATUS_OK
    return (
        inspect_lines(lines, layout)
        .withColumn("status", status.otherwise(STATUS_OK))
        .select(
            col("file").alias("file_name"),
            "status",
            *(when(is_valid, col(name)).alias(name) for name in layout.columns),
            when(~is_valid, col("line")).alias("raw_line"),
        )
    )


def ingest_movies(lake: Lake, table: str = "clean_movies") -> IngestResult:
    """Load new movie files into ``table`` with quote-aware parsing; invalid lines go to ``TABLE_quarantine``."""
    return _ingest(
        lake,
        table,
        layouts.MOVIES_FOLDER,
        validate_movie_lines,
        dict(layouts.MOVIES_QUOTED.columns),
    )


def ingest_ratings(lake: Lake, table: str = "clean_ratings") -> IngestResult:
    """Load new rating files into ``table``, partitioned by ``rating_year``; invalid lines go to ``TABLE_quarantine``."""
    columns = {**layouts.RATINGS_QUOTED.columns, "rating_year": "int"}
    return _ingest(
        lake,
        table,
        layouts.RATINGS_FOLDER,
        validate_rating_lines,
        columns,
        ["rating_year"],
    )


def _ingest(
    lake: Lake,
    table: str,
    folder_name: str,
    validate: Callable[[DataFrame], DataFrame],
    columns: dict[str, str],
    partition_by: Sequence[str] = (),
) -> IngestResult:
    """Ingest new files, partitioning by status so valid and invalid lines are written in one pass and one commit."""
    folder = lake.require_folder(folder_name)
    schema = _to_ddl(
        {"file_name": "string", **columns, "raw_line": "string", "status": "string"}
    )
    lines_table = AppendTable(
        lake,
        f"_{validate_output_table_name(table)}_lines",
        schema,
        ["status", *partition_by],
    )
    source = lake.qualified(lines_table.name)
    quarantine_view = f"{table}_quarantine"
    accepted_sql = f"SELECT {', '.join(columns)}, file_name FROM {source} WHERE status = '{STATUS_OK}'"
    quarantine_sql = f"SELECT file_name, status AS reason, raw_line FROM {source} WHERE status != '{STATUS_OK}'"
    lake.declare_view(table, accepted_sql, f"The valid lines of {folder}")
    lake.declare_view(quarantine_view, quarantine_sql, f"The invalid lines of {folder}")

    def load_batch(paths: list[str], load_no: int) -> None:
        lines = validate(_read_lines_with_relative_path(lake, folder, paths))
        # Rebalance to avoid small files: with late-arriving rows, every task would write one for every year.
        lines_table.append(
            lines.hint("rebalance", *partition_by) if partition_by else lines, load_no
        )

    watch_folder(lake, table, folder, load_batch)
    return IngestResult(
        lines_table.read(), lake.table(table), lake.table(quarantine_view)
    )


def load_rating_files(lake: Lake, table: str = "loaded_ratings") -> DataFrame:
    """Append new rating files to ``table`` without validation, parsing them as the build flow does.

    Runs are numbered from 1, and the audit table ``TABLE_files`` records which run loaded each file.
    Returns the audit rows with each file's ``row_count`` and ``rating_sum`` in ``table``.
    """
    folder = lake.require_folder(layouts.RATINGS_FOLDER)
    ratings_table = AppendTable(
        lake,
        validate_output_table_name(table),
        _to_ddl({**layouts.RATINGS.columns, "file_name": "string"}),
    )
    files_table = AppendTable(lake, f"{table}_files", _LOADED_FILES_SCHEMA)
    completed_runs = LoadDirectory(lake, f"_{table}_runs")
    run_no = completed_runs.latest() + 1

    def load_batch(paths: list[str], load_no: int) -> None:
        lines = _read_lines_with_relative_path(lake, folder, paths).withColumnRenamed(
            "file", "file_name"
        )
        ratings_table.append(
            parse_lines(lines, layouts.RATINGS, keep=["file_name"]), load_no
        )
        loaded_files = [(path.removeprefix(f"{folder}/"), run_no) for path in paths]
        files_table.append(
            create_small_df(lake.spark, loaded_files, _LOADED_FILES_SCHEMA).coalesce(1),
            load_no,
        )

    watch_folder(lake, table, folder, load_batch)
    completed_runs.commit(run_no, lambda _: None)
    file_stats = (
        ratings_table.read()
        .groupBy("file_name")
        .agg(count("*").alias("row_count"), F.sum("rating").alias("rating_sum"))
    )
    return (
        files_table.read()
        .select("file_name", "run_no")
        .join(file_stats, "file_name", "left")
        .fillna(0)
    )


def _read_lines_with_relative_path(
    lake: Lake, folder: LakePath, paths: list[str]
) -> DataFrame:
    return read_lines(lake.spark, paths, header=True).withColumn(
        "file", relative_path("file", str(folder))
    )


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {type_name}" for name, type_name in columns.items())
