"""Run streaming queries that write to tables, with one numbered load per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelyard.lake import Lake
from reelyard.paths import LakePath
from reelyard.session import settings, get_shuffle_partitions
from reelyard.sources.datasets import create_file_stream_reader

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State is unbounded without a watermark, so store it on disk in RocksDB with changelog checkpointing.
_ROCKSDB_CONF = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> None:
    """Call ``process_batch(df, load_no)`` for each micro-batch of ``stream_df``, numbering them from 1.

    By default this returns once all available data is processed. With a trigger interval such as
    ``every="1 minute"`` it runs until stopped. An interrupted batch is replayed with the same
    load number and the same rows.

    Each batch is staged to storage first, so the streaming state is updated exactly once and
    ``process_batch`` gets a materialized DataFrame of known size that it may read repeatedly or not at all.
    """

    def stage_and_process(batch_df: DataFrame, load_no: int) -> None:
        with lake.staged(batch_df) as staged_df:
            process_batch(staged_df, load_no)

    _run_query(lake, job_name, stream_df, stage_and_process, output_mode, every)


def run_stateless_stream(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> None:
    """Like ``run_stream``, but for stateless streams, whose micro-batches do not need staging."""
    _run_query(lake, job_name, stream_df, process_batch, "append", every)


def watch_folder(
    lake: Lake,
    job_name: str,
    folder: LakePath,
    process_files: Callable[[list[str], int], None],
    every: str | None = None,
    files_per_load: int = 10_000,
) -> None:
    """Call ``process_files(paths, load_no)`` for the files in ``folder`` that the job has not yet processed.

    The stream only lists files, and checkpoints each load's list before calling ``process_files``.
    Each file therefore belongs to exactly one load and is never reopened once that load completes.
    """
    files_df = (
        create_file_stream_reader(lake.spark, files_per_load)
        .format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .load(str(folder))
    )

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        # Deduplicate paths: Spark lists a batch's files repeatedly when a file name contains a glob character.
        if paths := sorted({row.path for row in batch_df.collect()}):
            process_files(paths, load_no)

    run_stateless_stream(lake, job_name, files_df.select("path"), process_batch, every)


def _run_query(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    every: str | None,
) -> None:
    spark = lake.spark
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
        )
        .queryName(f"{lake.database}.{job_name}")
        .outputMode(output_mode)
        .option("checkpointLocation", str(_get_checkpoint_path(lake, job_name)))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    state_store_conf = (
        {} if spark.conf.get(_STATE_STORE_SETTING, None) else _ROCKSDB_CONF
    )
    with settings(
        spark,
        {
            **state_store_conf,
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        },
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_checkpoint_path(lake: Lake, job_name: str) -> LakePath:
    """Return the job's checkpoint directory, creating it on the first run.

    Raise if the checkpoint was lost, because load numbers would restart at 1 and new batches
    would be skipped as already processed.
    """
    checkpoint_dir = lake.warehouse / "stream-checkpoints" / job_name.lower()
    start_marker = lake.table_folder(f"_{job_name}_started")
    if not start_marker.exists():
        checkpoint_dir.make_folder()
        start_marker.write_text("")
    elif not checkpoint_dir.exists():
        raise FileNotFoundError(
            f"the checkpoint {checkpoint_dir} is gone; restore it, or start afresh under a new table name"
        )
    return checkpoint_dir
