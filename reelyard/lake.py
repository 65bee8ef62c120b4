"""Data lake access for jobs: a root folder and the catalog database in which its tables are registered."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.quoting import identifier, quote_literal
from reelyard.paths import GLOB_CHARACTERS, LakePath, OwnedFolder
from reelyard.session import new_scratch_path

_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_UNSAFE_IN_FILE_NAME = re.compile(r"^[._]|[/:\x00-\x1f]")


class NotStoredError(LookupError):
    """Raised when a required table or model has not been saved yet."""


def validate_name(name: str) -> str:
    """Validate that a database or table name is a letter followed by letters, digits or ``_``.

    This reserves names with a leading underscore for the library's helper tables.
    """
    if not isinstance(name, str) or not _NAME_PATTERN.fullmatch(name):
        raise ValueError(f"unusable database or table name: {name!r}")
    return name


def check_file_name(name: str) -> str:
    """Reject file names that allow path traversal or that Spark would treat as hidden."""
    if not name or _UNSAFE_IN_FILE_NAME.search(name):
        raise ValueError(f"unsafe file or folder name: {name!r}")
    return name


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket count and bucketing columns. Joins and aggregations on these columns avoid a shuffle."""

    count: int
    columns: Sequence[str]


class Lake:
    """A root folder on a Hadoop-compatible file system, paired with a database in the session catalog.

    All tables are external. Outputs are written to ``_staging/`` first, then renamed into place.
    Replaced outputs are archived in ``_history/``, except for files written by the same run.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        if not root or GLOB_CHARACTERS.search(str(root)):
            raise ValueError(f"unusable lake root: {root!r}")
        self.spark = spark
        self.root = LakePath(spark, str(root))
        self.database = validate_name(database)
        self._has_database = False
        self._own_files: dict[str, tuple[int, int] | None] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with a unique database name in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark), f"reelyard_{uuid.uuid4().hex}")

    def with_database(self, database: str) -> Lake:
        return Lake(self.spark, str(self.root), database)

    def path(self, relative_path: str) -> LakePath:
        """Resolve ``relative_path`` against the root, rejecting globs, hidden names and path traversal."""
        if not relative_path or GLOB_CHARACTERS.search(relative_path):
            raise ValueError(f"not a plain path below the lake root: {relative_path!r}")
        return self.root / "/".join(
            map(check_file_name, relative_path.rstrip("/").split("/"))
        )

    def relative(self, path: LakePath) -> str:
        """Strip the root prefix so the path stays valid if the lake moves. Paths outside the root are unchanged."""
        return str(path).removeprefix(f"{self.root}/")

    def resolve(self, path: str) -> LakePath:
        """Convert a string returned by ``relative`` back to an absolute path."""
        return LakePath(self.spark, path) if ":" in path else self.root / path

    def require_folder(self, relative_path: str) -> LakePath:
        folder = self.path(relative_path)
        if not folder.is_folder():
            raise FileNotFoundError(f"input folder {folder} is missing")
        return folder

    @property
    def warehouse(self) -> LakePath:
        """The folder containing the database's stored tables."""
        return self.root / f"{self.database.lower()}.db"

    def table_folder(self, name: str) -> LakePath:
        """Return a table's location. A leading underscore becomes ``helper-`` so the folder is not hidden."""
        return self.warehouse / re.sub(r"^_", "helper-", name.lower())

    def new_staging_folder(self) -> OwnedFolder:
        return OwnedFolder(self.root / "_staging" / uuid.uuid4().hex)

    @contextmanager
    def staging(self) -> Iterator[LakePath]:
        """Yield a new staging folder and delete anything left in it on exit."""
        folder = self.new_staging_folder()
        try:
            yield folder.path
        finally:
            folder.remove()

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """Materialise ``df`` as temporary Parquet so it can be reused within the block without recomputation."""
        with self.staging() as staging:
            df.write.parquet(str(staging / "rows"))
            yield self.spark.read.schema(df.schema).parquet(str(staging / "rows"))

    def swap_in(self, staged_path: LakePath, target: LakePath) -> None:
        """Publish a staged file or folder by renaming it to ``target``.

        The previous version is archived, unless it is a file that this instance published and that has not been
        modified since. This keeps jobs that publish after every batch from accumulating history.
        """
        last_published_version = self._own_files.get(str(target))
        new_version = staged_path.file_version()
        if not target.exists():
            staged_path.move_to(target)
        elif last_published_version and last_published_version == target.file_version():
            backup_folder = self.new_staging_folder()
            try:
                _replace_with_rollback(
                    staged_path, target, backup_folder.path / target.name
                )
            finally:
                if target.exists():
                    backup_folder.remove()
        else:
            archive_id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
            _replace_with_rollback(
                staged_path,
                target,
                self.root / "_history" / archive_id / self.relative(target),
            )
        self._own_files[str(target)] = new_version

    def fixed_at_first_use(self, setting_path: LakePath, value: str) -> str:
        """Return the setting stored at ``setting_path``, persisting ``value`` on first use so later runs reuse it."""
        if not setting_path.exists():
            with self.staging() as staging:
                (staging / "record").write_text(value)
                (staging / "record").move_to(setting_path)
        return setting_path.read_text()

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{identifier(self.database)}.{identifier(name)}"

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def refresh(self, name: str) -> None:
        """Refresh a table's cached metadata so that reads see the files currently in its folder."""
        self.spark.catalog.refreshTable(self.qualified(name))

    def create_database(self) -> None:
        if not self._has_database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(self.database)} LOCATION {quote_literal(self.warehouse)}"
            )
            self._has_database = True

    def create_table(
        self,
        name: str,
        columns: str,
        source: str,
        folder: LakePath,
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> None:
        """Register an external table over ``folder`` if the table does not already exist."""
        self.create_database()
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({columns}) USING {source}"
        ]
        if options:
            pairs = ", ".join(
                f"{quote_literal(key)} = {quote_literal(value)}"
                for key, value in options.items()
            )
            clauses.append(f"OPTIONS ({pairs})")
        if partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
            )
        if buckets:
            clauses.append(
                f"CLUSTERED BY ({', '.join(map(identifier, buckets.columns))}) INTO {buckets.count} BUCKETS"
            )
        self.spark.sql(" ".join([*clauses, f"LOCATION {quote_literal(folder)}"]))

    def create_view(self, name: str, query: str, comment: str = "") -> None:
        self.create_database()
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {quote_literal(comment)} AS {query}"
        )

    def is_declared(self, name: str, comment: str) -> bool:
        """Check whether the view exists. Raise if a table or view with this name has a different comment."""
        if not self.has_table(name):
            return False
        existing_comment = self.spark.catalog.getTable(self.qualified(name)).description
        if existing_comment != comment:
            raise ValueError(
                f"table {self.qualified(name)} exists but is declared differently: {existing_comment}"
            )
        return True

    def declare_view(self, name: str, query: str, comment: str) -> None:
        """Create a user-facing view if it is missing and persist its definition. Never replaces another table."""
        if not self.is_declared(name, comment):
            self.create_view(name, query, comment)
        self.record_table(name, "view", query=query, comment=comment)

    def record_table(self, name: str, kind: str, **details: object) -> None:
        """Persist the metadata a later process needs to re-register the table, unless it is unchanged."""
        record = json.loads(json.dumps({"kind": kind, "details": details}))
        folder = self._records / name.lower()
        version_files = folder.glob("*.json")
        if _read_latest_record(version_files) != record:
            (folder / f"{len(version_files):06d}.json").write_text(json.dumps(record))

    def recorded_tables(self) -> dict[str, dict]:
        """Return the latest metadata record for each table."""
        records = {
            folder.name: _read_latest_record(folder.glob("*.json"))
            for folder in self._records.glob("*")
        }
        return {name: record for name, record in records.items() if record}

    @property
    def _records(self) -> LakePath:
        return self.warehouse / "_tables"

    def close(self) -> None:
        """Drop all of the database's tables from the session catalog, keeping their files and metadata records."""
        for table in (
            self.spark.sql(f"SHOW TABLES IN {identifier(self.database)}")
            .filter("NOT isTemporary")
            .collect()
        ):
            self.drop(table.tableName)

    def drop(self, name: str) -> None:
        """Drop a table or view from the catalog if it exists, keeping its data files."""
        if not self.has_table(name):
            return
        table_type = self.spark.catalog.getTable(self.qualified(name)).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{self.qualified(name)} is a managed table; dropping it would delete its data"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.qualified(name)}"
        )


def _replace_with_rollback(
    staged_path: LakePath, target: LakePath, backup_path: LakePath
) -> None:
    target.move_to(backup_path)
    try:
        staged_path.move_to(target)
    except BaseException:
        backup_path.move_to(target)
        raise


def _read_latest_record(version_files: Sequence[LakePath]) -> dict | None:
    """Return the latest valid metadata record, skipping files left partially written by a killed job."""
    for file in reversed(version_files):
        with suppress(json.JSONDecodeError):
            return json.loads(file.read_text())
    return None
