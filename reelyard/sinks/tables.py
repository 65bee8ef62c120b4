"""Parquet tables with atomic commits, so an interrupted job never leaves a partial write.

Each change is written to a staging folder and committed by a single rename to ``load_no=N``. The
folders are the source of truth: a session with an empty catalog recovers the tables from them.
Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelyard.functions.quoting import schema_to_ddl, quote_literal
from reelyard.lake import BucketSpec, Lake, NotStoredError
from reelyard.paths import LakePath, OwnedFolder
from reelyard.session import get_shuffle_partitions

LOAD_NO = "load_no"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SCHEMA_FILE = "_SCHEMA"


class LoadDirectory:
    """The committed loads of a table or model, stored as numbered subfolders."""

    def __init__(self, lake: Lake, name: str):
        self._lake = lake
        self.folder = lake.table_folder(name)
        self._written: dict[int, OwnedFolder] = {}

    def path(self, load_no: int) -> LakePath:
        return self.folder / f"{LOAD_NO}={load_no}"

    def numbers(self) -> list[int]:
        return sorted(
            int(path.name.partition("=")[2])
            for path in self.folder.glob(f"{LOAD_NO}=*")
        )

    def latest(self) -> int:
        """Return the highest load number, or 0 if there are no loads."""
        return max(self.numbers(), default=0)

    def commit(self, load_no: int, write_fn: Callable[[LakePath], None]) -> None:
        """Call ``write_fn`` on a new staging folder, then commit the folder as load ``load_no``."""
        staging_folder = self._lake.new_staging_folder()
        try:
            write_fn(staging_folder.path)
            staging_folder.move_to(self.path(load_no))
        except Exception:
            staging_folder.remove()
            raise
        self._written[load_no] = staging_folder

    def release_before(self, load_no: int) -> list[int]:
        """Delete this instance's loads below ``load_no`` and return their numbers. Loads from earlier runs are kept."""
        expired_loads = [number for number in self._written if number < load_no]
        for expired_load in expired_loads:
            self._written.pop(expired_load).remove()
        return expired_loads


def validate_table_name_available(lake: Lake, name: str, loads: LoadDirectory) -> None:
    """Raise ``ValueError`` if a new table's name is already in use in the catalog."""
    if not loads.folder.exists() and lake.has_table(name):
        raise ValueError(f"the name {lake.qualified(name)} belongs to another table")


def _write_parquet(
    df: DataFrame, folder: LakePath, partition_by: Sequence[str]
) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(str(folder))


class SnapshotTable:
    """A table that is fully replaced on each write. Its catalog entry points to the latest committed snapshot."""

    def __init__(self, lake: Lake, name: str, partition_by: Sequence[str] = ()):
        self.lake = lake
        self.name = name
        self.partition_by = partition_by
        self._loads = LoadDirectory(lake, name)
        self._registered = 0

    @property
    def version(self) -> int:
        """The version of the latest snapshot, or 0 if the table has never been written."""
        return self._loads.latest()

    def read(self) -> DataFrame:
        """Return the latest snapshot, registering it first if its writer stopped before doing so."""
        version = self.version
        if not version:
            raise NotStoredError(
                f"table {self.lake.qualified(self.name)} has not been stored"
            )
        if version != self._registered:
            self._register(
                version, (self._loads.path(version) / _SCHEMA_FILE).read_text()
            )
        return self.lake.table(self.name)

    def marker(self, name: str) -> LakePath:
        """Return the path of a marker file in the latest snapshot."""
        return self._loads.path(self.version) / f"_{name}"

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot, or as ``version`` if given, and return the table."""
        previous_version = self.version
        columns = schema_to_ddl(df.schema)
        version = version or previous_version + 1

        def write_snapshot(folder: LakePath) -> None:
            _write_parquet(df, folder, self.partition_by)
            (folder / _SCHEMA_FILE).write_text(columns)

        validate_table_name_available(self.lake, self.name, self._loads)
        self.lake.record_table(self.name, "snapshot", partition_by=self.partition_by)
        self._loads.commit(version, write_snapshot)
        self._register(version, columns)
        self._loads.release_before(previous_version)
        return self.lake.table(self.name)

    def _register(self, version: int, columns: str) -> None:
        """Update the table location atomically, or recreate the table if it is partitioned or its schema changed."""
        lake = self.lake
        folder = self._loads.path(version)
        can_set_location = not self.partition_by and lake.has_table(self.name)
        if can_set_location and schema_to_ddl(lake.table(self.name).schema) == columns:
            lake.spark.sql(
                f"ALTER TABLE {lake.qualified(self.name)} SET LOCATION {quote_literal(folder)}"
            )
        else:
            lake.drop(self.name)
            lake.create_table(
                self.name, columns, "parquet", folder, partition_by=self.partition_by
            )
            if self.partition_by:
                lake.spark.catalog.recoverPartitions(lake.qualified(self.name))
        self._registered = version


class AppendTable:
    """A table that appends each numbered load exactly once. ``load_no`` is its first partition column.

    It can be partitioned further, or bucketed by columns without skew. The number of ``buckets``
    defaults to the shuffle partition count and is fixed when the table is first opened.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        columns: str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ):
        self.lake = lake
        self.name = name
        self.schema = StructType.fromDDL(columns)
        self.partition_by = partition_by
        self.loads = LoadDirectory(lake, name)
        validate_table_name_available(lake, name, self.loads)
        self.loads.folder.make_folder()
        self._buckets = None
        if bucket_by:
            requested_buckets = buckets or get_shuffle_partitions(lake.spark)
            num_buckets = lake.fixed_at_first_use(
                self.loads.folder / "_BUCKETS", str(requested_buckets)
            )
            self._buckets = BucketSpec(int(num_buckets), bucket_by)
        layout = {"partition_by": (LOAD_NO, *partition_by), "buckets": self._buckets}
        lake.create_table(
            name, f"{columns}, {LOAD_NO} int", "parquet", self.loads.folder, **layout
        )
        lake.record_table(
            name,
            "append",
            columns=columns,
            partition_by=partition_by,
            bucket_by=bucket_by,
        )
        if self.loads.latest():
            lake.spark.catalog.recoverPartitions(lake.qualified(name))

    def read(self) -> DataFrame:
        return self.lake.table(self.name)

    def append(self, df: DataFrame, load_no: int, marker: str | None = None) -> None:
        """Append ``df`` as load ``load_no`` unless that load exists, optionally with an empty marker file."""

        def write_load(folder: LakePath) -> None:
            if self._buckets:
                self._write_buckets(df.to(self.schema), folder)
            else:
                _write_parquet(df.to(self.schema), folder, self.partition_by)
            if marker:
                (folder / marker).write_text("")

        if not self.loads.path(load_no).exists():
            self.loads.commit(load_no, write_load)
        self._add_partitions(load_no)

    def release_before(self, load_no: int) -> None:
        """Delete the loads below ``load_no`` that this instance appended, and drop their partitions."""
        if partitions := ", ".join(
            f"PARTITION ({LOAD_NO} = {n})" for n in self.loads.release_before(load_no)
        ):
            self.lake.spark.sql(
                f"ALTER TABLE {self.lake.qualified(self.name)} DROP IF EXISTS {partitions}"
            )

    def _write_buckets(self, df: DataFrame, folder: LakePath) -> None:
        """Write bucketed files through a temporary table, since Spark supports bucketing only for tables."""
        count = self._buckets.count
        columns = self._buckets.columns
        temp_table = f"_writing_{folder.name}"
        writer = (
            df.repartition(count, *columns)
            .write.partitionBy(*self.partition_by)
            .bucketBy(count, *columns)
        )
        writer.sortBy(*columns).saveAsTable(
            self.lake.qualified(temp_table), "parquet", path=str(folder)
        )
        self.lake.drop(temp_table)

    def _add_partitions(self, load_no: int) -> None:
        pattern = "/".join(
            [f"{LOAD_NO}={load_no}", *(f"{column}=*" for column in self.partition_by)]
        )
        clauses = []
        for folder in self.loads.folder.glob(pattern):
            key_values = (
                segment.split("=", 1)
                for segment in str(folder).split("/")[-1 - len(self.partition_by) :]
            )
            partition_spec = ", ".join(
                f"{column} = {'NULL' if value == _NULL_PARTITION else quote_literal(unquote(value))}"
                for column, value in key_values
            )
            clauses.append(f"PARTITION ({partition_spec})")
        if clauses:
            self.lake.spark.sql(
                f"ALTER TABLE {self.lake.qualified(self.name)} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
