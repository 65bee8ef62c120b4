"""Test landing, ingestion, refreshes and merges for idempotency, out-of-order batches and failure recovery."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelyard.functions.text import relative_path
from reelyard.plans import queries_sql as sql
from reelyard.plans.ingest import ingest_movies, ingest_ratings, load_rating_files
from reelyard.plans.landing import original_file_name, land_ratings, unpack_archive
from reelyard.plans.refresh import GenreRefresh
from reelyard.plans.upserts import CurrentRatings, MovieCatalog
from reelyard.session import create_small_df
from reelyard.sources.datasets import LINE_ARCHIVE_SCHEMA, RATING_SCHEMA, load_all
from reelyard.sources.delimited import read_delimited
from reelyard.sources.layouts import RATINGS_ALT
from reelyard.sources.lines import read_archive_lines, read_lines
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows
from tests.failures import inject_task_failure, run_with_rename_failure


def test_unpack_restores_files_byte_for_byte(spark, lake, root, large_scale_plans):
    lines = [(-number, "big one%.csv", f"line {number}") for number in range(500)] + [
        (1, "b", "x\r"),
        (2, "b", ""),
    ]
    unpack_archive(lake, create_small_df(spark, lines, LINE_ARCHIVE_SCHEMA), "in")
    assert (root / "in/big one%.csv").read_text() == "".join(
        f"line {number}\n" for number in reversed(range(500))
    )
    assert (root / "in/b").read_bytes() == b"x\r\n\n"


def test_unpack_splits_large_files_and_preserves_lines_with_and_without_headers(
    spark, lake, root
):
    lines = [(-number, "long.csv", f"line {number}") for number in range(500)]
    archive = create_small_df(
        spark, [*lines, (1, "b~part1", "x"), (2, "b~part1", " ")], LINE_ARCHIVE_SCHEMA
    )
    folder = unpack_archive(lake, archive, "in", part_bytes=500)
    assert max(file.stat().st_size for file in (root / "in").iterdir()) < 800
    for header in (False, True):
        actual_df = read_lines(spark, folder, header).select(
            original_file_name(relative_path("file", str(folder))), "line"
        )
        assert_same_rows(actual_df, read_archive_lines(archive, header))


@pytest.mark.parametrize("name", ["../outside.csv", "a/b", "_hidden", ".."])
def test_unpack_rejects_unsafe_file_names(spark, lake, root, name):
    with pytest.raises(ValueError, match="unsafe"):
        unpack_archive(
            lake,
            create_small_df(
                spark, [(1, "fine.csv", "x"), (2, name, "x")], LINE_ARCHIVE_SCHEMA
            ),
            "in",
        )
    assert not (root / "in").exists()


def test_landing_overwrites_both_folders_only_on_success(spark, lake, root):
    def read_csv_text(folder):
        return "".join(path.read_text() for path in (root / folder).glob("*.csv"))

    land_ratings(lake, create_small_df(spark, [(1, 1, 1.0, None)] * 3, RATING_SCHEMA))
    latest_df = create_small_df(
        spark, [(2**40, None, 4.5, datetime(2021, 3, 14, 2, 30, 0, 900))], RATING_SCHEMA
    )
    land_ratings(lake, latest_df)
    with pytest.raises(Exception, match="task failed"):
        land_ratings(lake, inject_task_failure(latest_df))
    assert (
        read_csv_text("ratings")
        == "user_id,movie_id,rating,rated_epoch\n1099511627776,\\N,4.5,1615689000\n"
    )
    assert (
        read_csv_text("ratings-alt")
        == "user_id,movie_id,rating,rated_at\n1099511627776,\\N,4.5,2021-03-14 02:30:00\n"
    )


def test_landing_rejects_overwriting_its_input_folder(spark, sample_lake):
    with pytest.raises(ValueError, match="overlaps an input"):
        land_ratings(
            sample_lake,
            read_delimited(spark, sample_lake.path("ratings-alt"), RATINGS_ALT),
        )


def test_movie_ingest_quarantines_invalid_lines_and_is_idempotent(lake, root):
    # Synthetic lines, two of them deliberately invalid.
    samples.write_files(
        root, {"movies/m.csv": 'head\n1,"open,Drama\n2,"A, B",\\N\nx,C,War\n'}
    )
    ingest_movies(lake)
    result = ingest_movies(samples.simulate_restart(lake))
    assert_same_rows(result.accepted, [(2, "A, B", None, "m.csv")])
    assert_same_rows(
        result.quarantined,
        [("m.csv", "malformed", '1,"open,Drama'), ("m.csv", "bad_id", "x,C,War")],
    )


def test_rating_ingest_retry_adds_no_duplicates_and_partitions_by_year(
    sample_lake, root
):
    assert run_with_rename_failure(lambda: ingest_ratings(sample_lake), at_rename=1)
    samples.write_files(root, {"ratings/more.csv": samples.MORE_RATINGS})
    result = ingest_ratings(sample_lake)
    assert_same_rows(
        result.accepted.groupBy("rating_year").count(), [(2001, 13), (2020, 1)]
    )
    assert_same_rows(result.quarantined.select("reason"), [("bad_rating",)] * 2)
    assert len(list(root.rglob("rating_year=2020/*.parquet"))) == 1


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_failed_load_completes_after_restart(sample_lake, rename):
    assert run_with_rename_failure(lambda: load_rating_files(sample_lake), rename)
    assert_same_rows(
        load_rating_files(samples.simulate_restart(sample_lake)),
        [("ratings.csv", 1, 15, 43)],
    )


def test_loaded_files_are_skipped_and_empty_runs_increment_load_number(
    sample_lake, root
):
    load_rating_files(sample_lake)
    samples.write_files(root, {"ratings/ratings.csv": "changed\n1,1,1,1\n"})
    load_rating_files(sample_lake)
    samples.write_files(
        root,
        {
            "ratings/old.csv": samples.MORE_RATINGS,
            "ratings/bare.csv": samples.RATING_HEADER,
        },
    )
    os.utime(root / "ratings/old.csv", (1e9, 1e9))
    expected = [("ratings.csv", 1, 15, 43), ("old.csv", 3, 1, 5), ("bare.csv", 3, 0, 0)]
    assert_same_rows(load_rating_files(sample_lake), expected)


def make_overlapping_batches(feed):
    """Split the feed into three batches, newest first, with some messages appearing in two batches."""
    day = F.day("sent_at")
    return [feed.filter(day >= 8), feed.filter(day.between(7, 8)), feed.filter(day < 7)]


@pytest.mark.parametrize("rename", [1, 2, 3])
def test_refresh_handles_failures_replays_and_out_of_order_batches(
    spark, lake, root, odd_dir, rename
):
    movies, ratings, feed = load_all(
        spark, odd_dir, "movies", "ratings", "rating_updates"
    )
    first, second, third = make_overlapping_batches(feed)
    refresh = GenreRefresh(lake, movies)
    with pytest.raises(LookupError, match="seeded"):
        refresh.apply(first)
    refresh.seed(ratings)
    refresh.apply(first)
    assert run_with_rename_failure(lambda: refresh.apply(second), rename)
    assert lake.table("scifi").count() > 0

    refresh = GenreRefresh(samples.simulate_restart(lake), movies)
    refresh.seed(inject_task_failure(ratings))
    for batch in (third, second, first):
        refresh.apply(batch)
    assert_matches_sql(lake.table("scifi"), sql.REFRESH_GENRE_TABLE, odd_dir)
    published = gzip.decompress((root / "scifi/scifi-movies.json.gz").read_bytes())
    assert published.count(b"\n") == refresh.table.read().count()


def test_replayed_batch_does_not_rewrite_table_or_file(spark, lake, root, odd_dir):
    movies, ratings, feed = load_all(
        spark, odd_dir, "movies", "ratings", "rating_updates"
    )
    refresh = GenreRefresh(lake, movies)
    refresh.seed(ratings)
    published_version = refresh.apply(feed).file_version()
    restarted_refresh = GenreRefresh(samples.simulate_restart(lake), movies)
    assert restarted_refresh.apply(feed).file_version() == published_version
    assert restarted_refresh.table.version == 2 and not (root / "_history").exists()


@pytest.mark.parametrize(
    ("kind", "inputs", "statement"),
    [
        (MovieCatalog, ("movies", "movie_updates"), sql.UPSERT_MOVIE_CATALOG),
        (CurrentRatings, ("ratings", "rating_updates"), sql.UPSERT_RATINGS),
    ],
    ids=["catalog", "ratings"],
)
def test_merge_handles_failures_replays_and_out_of_order_batches(
    spark, lake, odd_dir, kind, inputs, statement
):
    initial_df, feed = load_all(spark, odd_dir, *inputs)
    first, second, third = make_overlapping_batches(feed)
    table = kind(lake)
    table.seed(initial_df)
    table.apply(first)
    before = table.read().collect()
    assert run_with_rename_failure(lambda: table.apply(second), at_rename=1)
    assert_same_rows(table.read(), before)

    table = kind(samples.simulate_restart(lake))
    table.seed(initial_df)
    for batch in (second, third, third):
        table.apply(batch)
    assert_matches_sql(table.read(), statement, odd_dir)
