"""Export pipeline: publish a stored genre table as files for data scientists."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from reelyard.lake import Lake, validate_name
from reelyard.operators.differences import count_by_key_per_table
from reelyard.paths import LakePath
from reelyard.plans.build import GENRE_TABLE
from reelyard.sinks.exports import export_table, resolve_output_path, publish_file
from reelyard.sinks.formats import COMMA_TEXT, FileFormat
from reelyard.sinks.tables import SnapshotTable

EXPORT_TABLE = "export"


@dataclass(frozen=True)
class ExportResult:
    """Outputs of an export: the export table, the published file's path, and that file's rows."""

    table: DataFrame
    file: LakePath
    published: DataFrame


def get_published_path(table: str, file_format: FileFormat) -> str:
    """The stable place of a genre table's file in the lake, such as ``scifi/scifi-movies.csv.gz``."""
    return f"{table}/{table}-movies.{file_format.extension}"


def export(
    lake: Lake,
    table: str = GENRE_TABLE,
    file_format: FileFormat = COMMA_TEXT,
    folder: str = EXPORT_TABLE,
    publish_as: str | None = None,
) -> ExportResult:
    """Copy a stored table into ``folder`` as the ``export`` table and publish it as a single file.

    Rerunning fully overwrites the table, directory and file. A failed run leaves the previously
    published file unchanged.
    """
    publish_as = publish_as or get_published_path(validate_name(table), file_format)
    if table.lower() == EXPORT_TABLE:
        raise ValueError("the export table cannot be exported onto itself")
    if resolve_output_path(lake, folder).holds(resolve_output_path(lake, publish_as)):
        raise ValueError(
            f"the published file {publish_as!r} would lie inside the export folder"
        )
    if not file_format.joinable:
        raise ValueError(f"{file_format.extension} cannot be published as one file")
    source_df = _stored(lake, table)
    exported_df = export_table(lake, source_df, EXPORT_TABLE, file_format, folder)
    published_path = publish_file(lake, source_df, publish_as, file_format)
    return ExportResult(
        exported_df,
        published_path,
        file_format.read(lake.spark, published_path, source_df.schema),
    )


def verify(
    lake: Lake,
    table: str = GENRE_TABLE,
    file_format: FileFormat = COMMA_TEXT,
    folder: str = EXPORT_TABLE,
    publish_as: str | None = None,
) -> DataFrame:
    """Reconcile the export outputs against the stored table to detect stale or incomplete files.

    Returns ``(output_name, row_count, missing_rows, extra_rows)`` for the ``export`` directory and
    the ``published`` file.
    """
    source_df = _stored(lake, validate_name(table))
    paths = {
        "export": folder,
        "published": publish_as or get_published_path(table, file_format),
    }
    outputs = {
        name: file_format.read(lake.spark, lake.path(path), source_df.schema)
        for name, path in paths.items()
    }

    def summarize_output(output_name: str) -> Column:
        count_diff = col(output_name) - col("stored")
        metrics = {
            "row_count": col(output_name),
            "missing_rows": -count_diff,
            "extra_rows": count_diff,
        }
        sums = (
            zeroifnull(F.sum(when(metric > 0, metric))).alias(name)
            for name, metric in metrics.items()
        )
        return struct(lit(output_name).alias("output_name"), *sums)

    counts_df = count_by_key_per_table(source_df.columns, stored=source_df, **outputs)
    return counts_df.agg(
        array(*map(summarize_output, outputs)).alias("outputs")
    ).select(inline("outputs"))


def _stored(lake: Lake, table: str) -> DataFrame:
    """Read a catalog table. Tables written by the build pipeline are found even if the catalog is new or stale."""
    snapshot_table = SnapshotTable(lake, table)
    return (
        lake.table(table)
        if lake.has_table(table) and not snapshot_table.version
        else snapshot_table.read()
    )
