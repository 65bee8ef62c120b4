"""Tests that streaming jobs match batch results despite out-of-order input, failures and restarts."""

from __future__ import annotations

import gzip
import threading
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelyard.operators.feeds import RATING_COLUMNS, deduplicate_messages
from reelyard.plans.build import build
from reelyard.session import settings, create_small_df
from reelyard.sources.datasets import (
    MOVIE_SCHEMA,
    RATING_SCHEMA,
    load,
    load_all,
    load_stream,
)
from reelyard.streaming import queries_sql as sql
from reelyard.streaming.genre_tables import LiveGenreTable, follow_rating_files
from reelyard.streaming.rating_feed import (
    daily_genre_activity,
    land_updates,
    latest_ratings,
    rating_sessions,
)
from reelyard.streaming.runner import watch_folder
from reelyard.streaming.tagged_ratings import pair_tags_with_ratings
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import run_with_rename_failure
from tests.odd_data import to_arrow_table

STREAMED_DATASETS = ("rating_updates", "movie_updates", "movie_tags", "ratings")
NUM_BATCHES = 3


class FileStreamSource:
    """A streaming input directory that receives source rows in batches, with duplicates spread across batches."""

    def __init__(self, spark, source_dir: str, folder: Path):
        self.spark = spark
        self.source = source_dir
        self.folder = folder

    def deliver(self, batch_index: int) -> None:
        for name in STREAMED_DATASETS:
            table = pq.read_table(f"{self.source}/{name}.parquet")
            self.add(
                name, table.take(list(range(batch_index, len(table), NUM_BATCHES)))
            )

    def send(self, name: str, *rows: tuple) -> None:
        self.add(name, to_arrow_table(name, list(rows)))

    def add(self, name: str, table) -> None:
        dataset_dir = self.folder / f"{name}.parquet"
        dataset_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, dataset_dir / f"{len(list(dataset_dir.iterdir()))}.parquet"
        )

    def stream(self, name: str):
        return load_stream(self.spark, str(self.folder), name, files_per_batch=1)


def landing(lake, inbox):
    return land_updates(lake, inbox.stream("rating_updates")).select(
        "update_id", "status", "sent_at", *RATING_COLUMNS
    )


def latest(lake, inbox):
    return latest_ratings(lake, inbox.stream("rating_updates"))


def activity(lake, inbox):
    return daily_genre_activity(
        lake, inbox.stream("rating_updates"), load(lake.spark, inbox.source, "movies")
    )


def sessions(lake, inbox):
    return rating_sessions(lake, inbox.stream("rating_updates"))


def tagged(lake, inbox):
    return pair_tags_with_ratings(
        lake, inbox.stream("movie_tags"), inbox.stream("ratings")
    )


def genre_table(lake, inbox):
    table = LiveGenreTable(lake)
    table.seed(*load_all(lake.spark, inbox.source, "movies", "ratings"))
    return table.follow(inbox.stream("rating_updates"), inbox.stream("movie_updates"))


@pytest.mark.parametrize(
    ("job", "statement", "rename"),
    [
        pytest.param(job, statement, rename, id=f"{job.__name__}-{rename}")
        for job, statement, commits_per_batch in [
            (landing, sql.STREAM_LAND_UPDATES, 1),
            (latest, sql.STREAM_LATEST_RATINGS, 1),
            (activity, sql.STREAM_DAILY_GENRE_ACTIVITY, 1),
            (sessions, sql.STREAM_RATING_SESSIONS, 1),
            (tagged, sql.STREAM_TAGGED_RATINGS, 2),
            (genre_table, sql.STREAM_GENRE_TABLE, 2),
        ]
        for rename in range(1, commits_per_batch + 1)
    ],
)
def test_exactly_once_output_across_failures_and_restarts(
    spark, lake, root, odd_dir, tmp_path, job, statement, rename
):
    inbox = FileStreamSource(spark, odd_dir, tmp_path / "inbox")
    inbox.deliver(0)
    job(lake, inbox)

    # Simulate a crash after the batch is written to the tables but before the checkpoint commit.
    for commit_file in root.glob("*.db/stream-checkpoints/*/commits/*"):
        commit_file.unlink()
    job(lake, inbox)

    inbox.deliver(1)
    assert run_with_rename_failure(lambda: job(lake, inbox), rename)
    inbox.deliver(2)
    assert_matches_sql(job(samples.simulate_restart(lake), inbox), statement, odd_dir)


def test_incomplete_messages_are_quarantined(spark, lake, odd_dir):
    land_updates(lake, load_stream(spark, odd_dir, "rating_updates"))
    assert_same_rows(
        lake.table("landed_updates").select("status").distinct(),
        [("late",), ("on_time",)],
    )
    assert_same_rows(
        lake.table("landed_updates_quarantine").select("status").distinct(),
        [("incomplete",)],
    )


def test_messages_are_deduplicated_before_shuffle(spark, tmp_path):
    inbox = FileStreamSource(spark, "", tmp_path)
    inbox.send("rating_updates", *[(1, datetime(2025, 1, 1), 1, 1, 4.0, None)] * 5000)
    writer = (
        deduplicate_messages(inbox.stream("rating_updates"))
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", str(tmp_path / "checkpoint")).start()
    query.awaitTermination()
    [state_metrics] = query.recentProgress[0].stateOperators
    assert (
        state_metrics.numRowsUpdated,
        state_metrics.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 0)


def test_tag_joins_rating_from_earlier_batch_across_midnight_on_any_day_of_week(
    spark, lake, tmp_path
):
    inbox = FileStreamSource(spark, "", tmp_path / "inbox")
    years = range(2010, 2022)
    inbox.send("movie_tags")
    inbox.send(
        "ratings", *[(1, 1, 4.0, datetime(year, 6, 1, 23, 50)) for year in years]
    )
    assert tagged(lake, inbox).count() == 0
    inbox.send(
        "movie_tags",
        *[(1, 1, "late night", datetime(year, 6, 2, 0, 10)) for year in years],
    )
    assert tagged(lake, inbox).count() == len(years)


def test_tag_join_prunes_quarter_partitions(spark, lake, root, tmp_path):
    inbox = FileStreamSource(spark, "", tmp_path / "inbox")
    inbox.send("movie_tags")
    inbox.send("ratings", *[(1, 1, 4.0, datetime(year, 6, 1)) for year in (2010, 2020)])
    tagged(lake, inbox)
    min(root.rglob("quarter=*/*.parquet")).write_text(
        "corrupted on purpose, so that opening it would fail"
    )
    inbox.send("movie_tags", (1, 1, "recent", datetime(2020, 6, 1)))
    assert tagged(lake, inbox).count() == 1


def test_live_genre_table_inserts_on_rating_updates_title_and_deletes_on_genre_change(
    spark, lake, tmp_path
):
    inbox = FileStreamSource(spark, "", tmp_path / "inbox")
    table = LiveGenreTable(lake)
    sent_at = datetime(2025, 1, 1)
    table.seed(
        create_small_df(spark, [], MOVIE_SCHEMA),
        create_small_df(spark, [], RATING_SCHEMA),
    )

    def send_and_collect(feed, *messages):
        inbox.send(feed, *messages)
        return table.follow(
            inbox.stream("rating_updates"), inbox.stream("movie_updates")
        ).collect()

    inbox.send("rating_updates")
    assert (
        send_and_collect("movie_updates", (1, sent_at, 5, "Old (2000)", "Sci-Fi", None))
        == []
    )
    assert send_and_collect("rating_updates", (1, sent_at, 9, 5, 4.5, None)) == [
        ("Old ", "2000", 4.5)
    ]
    assert send_and_collect(
        "movie_updates", (2, sent_at, 5, "New (2001)", "Sci-Fi", False)
    ) == [("New ", "2001", 4.5)]
    assert (
        send_and_collect("movie_updates", (3, sent_at, 5, "New (2001)", "Drama", False))
        == []
    )


def count_published_lines(root):
    return gzip.decompress((root / "scifi/scifi-movies.csv.gz").read_bytes()).count(
        b"\n"
    )


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_new_files_update_table_and_published_file(sample_lake, root, rename):
    assert_same_rows(follow_rating_files(sample_lake), samples.EXPECTED_SCIFI_ROWS)
    samples.write_files(root, {"ratings/more.csv": samples.MORE_RATINGS})
    assert run_with_rename_failure(lambda: follow_rating_files(sample_lake), rename)
    assert count_published_lines(root) == 8
    assert_same_rows(
        follow_rating_files(samples.simulate_restart(sample_lake)),
        [*samples.EXPECTED_SCIFI_ROWS, samples.NEWLY_RATED_ROW],
    )
    assert count_published_lines(root) == 9


def test_rejects_target_table_of_different_genre_or_job(sample_lake):
    follow_rating_files(sample_lake, "Comedy", "live")
    with pytest.raises(ValueError, match="holds the genre 'Comedy'"):
        follow_rating_files(sample_lake, "Sci-Fi", "live")
    build(sample_lake, table="built")
    with pytest.raises(ValueError, match="another job"):
        follow_rating_files(sample_lake, table="built")


def test_watch_folder_lists_files_without_reading_contents(spark, sample_lake):
    callback_calls = []
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        watch_folder(
            sample_lake,
            "job",
            sample_lake.path("ratings"),
            lambda *args: callback_calls.append(args),
        )
    assert callback_calls == [([str(sample_lake.path("ratings/ratings.csv"))], 1)]


def test_job_fails_when_checkpoint_is_missing(sample_lake, root):
    follow_rating_files(sample_lake)
    [checkpoint_dir] = root.glob("*.db/stream-checkpoints")
    checkpoint_dir.rename(root / "misplaced")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        follow_rating_files(sample_lake)


def test_job_with_trigger_interval_keeps_processing_new_files(spark, sample_lake, root):
    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not list(root.glob(f"*.db/stream-checkpoints/scifi/commits/{batch_id}")):
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    job_thread = threading.Thread(
        target=follow_rating_files,
        args=(sample_lake,),
        kwargs={"every": "200 milliseconds"},
    )
    job_thread.start()
    try:
        wait_for_commit(0)
        samples.write_files(root, {"upload.csv": samples.MORE_RATINGS})
        (root / "upload.csv").rename(root / "ratings/more.csv")
        wait_for_commit(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert count_published_lines(root) == 9
