"""Merge-on-read upserts on plain Parquet: a base snapshot, delta loads, and a view that merges them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod
from pyspark.sql.types import StructType

from reelyard.functions.quoting import identifier
from reelyard.lake import Lake
from reelyard.session import get_shuffle_partitions
from reelyard.sinks.tables import (
    LOAD_NO,
    AppendTable,
    LoadDirectory,
    validate_table_name_available,
)

# Marker files that identify a load as a base snapshot, or as a compaction of all deltas since the last base.
_BASE = "_BASE"
_ALL_CHANGES = "_ALL_CHANGES"

_SLICE = "key_slice"
_MAX_SLICES = 1024


def _log_name(name: str) -> str:
    return f"_{name.lstrip('_')}_log"


class KeyedTable:
    """A table in which an upsert replaces all existing rows with a matching key.

    An upsert normally writes only the incoming rows as a delta load. Too many deltas are compacted
    into a single load, and deltas that grow too large are compacted into a new base snapshot. This
    keeps read and write costs independent of the table's history.

    A ``bucketed`` table needs no shuffle on merge or read. Its keys must be non-null and not
    heavily skewed. Each task processes one bucket, so create a large table with enough
    ``buckets``. A ``sliced`` table is hash-partitioned by key, so a lookup of a small batch of
    keys reads only the matching partitions.
    """

    MAX_CHANGE_LOADS = 16
    MAX_CHANGE_SHARE = 0.5

    def __init__(
        self,
        lake: Lake,
        name: str,
        columns: str,
        key: Sequence[str],
        bucketed: bool = False,
        sliced: bool = False,
        buckets: int | None = None,
    ):
        self.lake = lake
        self.name = name
        self._schema = StructType.fromDDL(columns)
        self._key = [identifier(column) for column in key]
        self._bucketed = bucketed
        self._equals = "=" if bucketed else "<=>"
        log_name = _log_name(name)
        validate_table_name_available(lake, name, LoadDirectory(lake, log_name))
        log_schema, partition_by = (
            (f"{columns}, {_SLICE} int", [_SLICE]) if sliced else (columns, [])
        )
        self._log = AppendTable(
            lake, log_name, log_schema, partition_by, key if bucketed else (), buckets
        )
        self._slices = (
            self._slice_count(buckets or get_shuffle_partitions(lake.spark))
            if sliced
            else None
        )
        lake.record_table(
            name, "keyed", columns=columns, key=key, bucketed=bucketed, sliced=sliced
        )
        self._base = self._last_marked(_BASE)
        self._first_change = max(self._last_marked(_ALL_CHANGES), self._base + 1)
        self._register()

    @staticmethod
    def is_stored(lake: Lake, name: str) -> bool:
        """Return whether any upsert was committed. Unlike opening the table, this does not lock in its layout."""
        return bool(LoadDirectory(lake, _log_name(name)).latest())

    @property
    def version(self) -> int:
        """The version of the latest upsert, or 0 if there is none."""
        return self._log.loads.latest()

    def read(self) -> DataFrame:
        return self.lake.table(self.name)

    def lookup(self, keys_df: DataFrame, superseded: bool = False) -> DataFrame:
        """Return the stored rows that match the keys in ``keys_df``.

        With ``superseded``, the result may include rows replaced by later upserts. A merge that discards
        those rows anyway can then skip reconciling the whole table and scan each load only once.
        """
        build_query = self._unreconciled if superseded else self._current
        stored_df = self.lake.spark.sql(build_query()) if superseded else self.read()
        if self._slices:
            slices = [
                str(slice_id)
                for slice_id, in keys_df.select(self._slice()).distinct().collect()
            ]
            stored_df = self.lake.spark.sql(
                build_query(f"{_SLICE} IN ({', '.join(slices)})" if slices else "false")
            )
        return self._match(stored_df, keys_df, "left_semi")

    def with_stored(self, df: DataFrame, superseded: bool = False) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys, as input for a merge."""
        return (
            df.union(self.lookup(df, superseded).select(*df.columns))
            if self._base
            else df
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the rows for every key in ``df``. Does nothing if ``version`` is already committed."""
        loads = self._log.loads
        current_version = self.version
        version = version or current_version + 1
        if version <= current_version:
            return
        delta_sizes = [
            loads.path(load_no).size()
            for load_no in loads.numbers()
            if load_no >= self._first_change
        ]
        if (
            not self._base
            or sum(delta_sizes) > self.MAX_CHANGE_SHARE * loads.path(self._base).size()
        ):
            self._append(
                self._overlay(self.read(), df) if self._base else df, version, _BASE
            )
            self._log.release_before(self._base)
            self._base, self._first_change = version, version + 1
        elif len(delta_sizes) >= self.MAX_CHANGE_LOADS:
            self._append(
                self._overlay(self.lake.spark.sql(self._newest_changes()), df),
                version,
                _ALL_CHANGES,
            )
            self._first_change = version
        else:
            self._append(df, version)
        self._register()

    def _append(self, df: DataFrame, version: int, marker: str | None = None) -> None:
        if self._slices:
            df = df.withColumn(_SLICE, self._slice())
            df = df if self._bucketed else df.hint("rebalance", _SLICE)
        self._log.append(df, version, marker)

    def _slice_count(self, buckets: int) -> int:
        """Return a slice count that divides ``buckets``. Both use Spark's hash, so each bucket maps to one slice."""
        divisor = max(
            count for count in range(1, _MAX_SLICES + 1) if buckets % count == 0
        )
        return int(
            self.lake.fixed_at_first_use(
                self._log.loads.folder / "_SLICES", str(divisor)
            )
        )

    def _slice(self) -> Column:
        types = {identifier(field.name): field.dataType for field in self._schema}
        return pmod(
            F.hash(*(col(column).cast(types[column]) for column in self._key)),
            self._slices,
        )

    def _last_marked(self, marker: str) -> int:
        loads = self._log.loads
        return next(
            (
                load_no
                for load_no in reversed(loads.numbers())
                if (loads.path(load_no) / marker).exists()
            ),
            0,
        )

    def _overlay(self, stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return self._match(stored_df, updates_df, "left_anti").union(
            updates_df.to(self._schema)
        )

    def _match(self, stored_df: DataFrame, df: DataFrame, how: str) -> DataFrame:
        keys_df = (
            df.select(*self._key)
            .distinct()
            .toDF(*(f"_key_{index}" for index in range(len(self._key))))
        )
        join_conditions = [
            expr(f"{column} {self._equals} _key_{index}")
            for index, column in enumerate(self._key)
        ]
        return stored_df.join(keys_df, join_conditions, how)

    def _loads_between(self, first_load: int, last_load: int, predicate: str) -> str:
        log_table = self.lake.qualified(self._log.name)
        return f"(SELECT * FROM {log_table} WHERE {LOAD_NO} BETWEEN {first_load} AND {last_load} AND {predicate})"

    def _newest_changes(self, predicate: str = "true") -> str:
        return f"""
            SELECT {", ".join(map(identifier, self._schema.names))}
            FROM (SELECT *, rank() OVER (PARTITION BY {", ".join(self._key)} ORDER BY {LOAD_NO} DESC) AS _age
                  FROM {self._loads_between(self._first_change, self.version, predicate)})
            WHERE _age = 1
        """

    def _current(self, predicate: str = "true") -> str:
        """Build the query for the current rows in the partitions that match ``predicate``."""
        columns = ", ".join(map(identifier, self._schema.names))
        query = f"SELECT {columns} FROM {self._loads_between(self._base, self._base, predicate)} base"
        if (version := self.version) > self._base:
            on = " AND ".join(
                f"base.{column} {self._equals} changes.{column}" for column in self._key
            )
            query += f" LEFT ANTI JOIN {self._loads_between(self._first_change, version, predicate)} changes ON {on}"
            query += f" UNION ALL {self._newest_changes(predicate)}"
        return query

    def _unreconciled(self, predicate: str = "true") -> str:
        """Like ``_current``, but keep superseded rows. Scan base and deltas separately so no task sorts both."""
        columns = ", ".join(map(identifier, self._schema.names))
        query = f"SELECT {columns} FROM {self._loads_between(self._base, self._base, predicate)}"
        if (version := self.version) > self._base:
            query += f" UNION ALL SELECT {columns} FROM {self._loads_between(self._first_change, version, predicate)}"
        return query

    def _register(self) -> None:
        self.lake.create_view(self.name, self._current())
