"""Re-register all of a lake's tables in a process with an empty catalog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from reelyard.lake import Lake
from reelyard.paths import LakePath
from reelyard.sinks.formats import SparkFormat
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sinks.tables import AppendTable, SnapshotTable
from reelyard.sources.delimited import TextLayout
from reelyard.sources.text_tables import register_text_table


def reopen_lakes(spark: SparkSession, root: str) -> dict[str, Lake]:
    """Register every table recorded under ``root`` and return the lakes keyed by database name.

    Runs no jobs and writes nothing. Each stored table reflects its latest committed load.
    """
    databases = [
        folder.name.removesuffix(".db") for folder in LakePath(spark, root).glob("*.db")
    ]
    lakes = {database: Lake(spark, root, database) for database in databases}
    for lake in lakes.values():
        table_metadata = lake.recorded_tables()
        for kind, open_table in _OPENERS.items():
            for name, metadata in table_metadata.items():
                if metadata["kind"] == kind:
                    open_table(lake, name, **metadata["details"])
    return lakes


def _open_text(lake: Lake, name: str, folder: str, layout: dict) -> None:
    register_text_table(lake, name, lake.resolve(folder), TextLayout(**layout))


def _open_files(
    lake: Lake, name: str, folder: str, columns: str, file_format: dict
) -> None:
    SparkFormat(**file_format).register(
        lake, name, lake.resolve(folder), StructType.fromDDL(columns)
    )


def _open_snapshot(lake: Lake, name: str, partition_by: list[str]) -> None:
    table = SnapshotTable(lake, name, partition_by)
    if table.version:
        table.read()


# Register views last because they depend on the other table types.
_OPENERS: dict[str, Callable[..., object]] = {
    "text": _open_text,
    "files": _open_files,
    "snapshot": _open_snapshot,
    "append": AppendTable,
    "keyed": KeyedTable,
    "view": Lake.declare_view,
}
