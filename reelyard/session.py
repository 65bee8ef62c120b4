"""SparkSession utilities for shared scratch storage and session configuration."""

from __future__ import annotations

import atexit
import math
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelyard.paths import LakePath, OwnedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_PARALLEL_JOBS = 4
_SCRATCH_SETTING = "spark.reelyard.scratchSpace"

# Target row count per join, aggregation or sort task. The config key overrides the default.
TASK_ROWS_SETTING = "spark.reelyard.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    A cluster must name one. A session on one machine that does not gets a temporary folder until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reelyard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = spark.conf.get(_SCRATCH_SETTING, None) or get_shared_folder(spark)
    return f"{folder.rstrip('/')}/reelyard-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate results in a new subfolder of the shared folder and delete it on exit.

    DataFrames are lazy and may depend on these files, so write or show them inside the ``with`` block.
    """
    folder = OwnedFolder(LakePath(spark, new_scratch_path(spark)))
    try:
        with settings(spark, {_SCRATCH_SETTING: str(folder.path)}):
            yield
    finally:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan
    downstream joins with the actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of job metrics, via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution (AQE) cannot resize.

    Uses ``spark.sql.shuffle.partitions``. If that is unset in local mode, uses the number of
    cores, which is a better fit than Spark's default of 200.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured is None and _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def compute_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return a partition count that scales with ``row_count`` to keep rows per task within the target.

    AQE sizes tasks by compressed bytes, but narrow rows take about 20 times as much space in a hash table.
    """
    return max(
        get_shuffle_partitions(spark), math.ceil(row_count / get_rows_per_task(spark))
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
