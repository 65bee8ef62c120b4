"""Tests that jobs limit their input scans and still handle edge-case rows correctly."""

from __future__ import annotations

import pytest

from reelyard.operators import running
from reelyard.plans.landing import land_ratings
from reelyard.plans.upserts import CurrentRatings
from reelyard.reports import features
from reelyard.session import TASK_ROWS_SETTING, materialize, settings, create_small_df
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sources.datasets import RATING_SCHEMA, SCHEMAS
from tests.compare import assert_same_rows

NUM_ROWS = 4000


@pytest.fixture(autouse=True)
def full_tasks(spark):
    """Lower the rows-per-task setting so that the test data fills eight tasks."""
    with settings(spark, {TASK_ROWS_SETTING: str(NUM_ROWS // 8)}):
        yield


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def make_synthetic_ratings(spark, movie_id_expr="id"):
    rated_at_expr = "make_timestamp_ntz(2000 + id % 20, 1, 1, 0, 0, 0) AS rated_at"
    columns = (
        "id AS user_id",
        f"{movie_id_expr} AS movie_id",
        "double(1 + id % 5) AS rating",
        rated_at_expr,
    )
    return materialize(spark.range(NUM_ROWS).selectExpr(*columns))


def create_typed_df(spark, rows, schema):
    """Create a DataFrame, casting timestamps from strings to allow years outside Python's datetime range."""
    raw_df = create_small_df(spark, rows, schema.replace("timestamp_ntz", "string"))
    return raw_df.selectExpr(
        *(
            "CAST({0} AS {1}) AS {0}".format(*field.split())
            for field in schema.split(",")
        )
    )


@pytest.mark.parametrize(
    ("movie_id", "passes"),
    [("id", 2), ("IF(id % 3 = 0, 0, id)", 3)],
    ids=["even", "hot film"],
)
def test_point_in_time_features_scan_tags_once_and_add_ratings_scan_only_for_hot_keys(
    spark, movie_id, passes
):
    df = make_synthetic_ratings(spark, movie_id)
    ratings, ratings_read = with_row_counter(df)
    tags, tags_read = with_row_counter(df.withColumnRenamed("rated_at", "tagged_at"))
    assert len(features.point_in_time_features(ratings, tags).collect()) == NUM_ROWS
    assert (ratings_read.value, tags_read.value) == (passes * NUM_ROWS, NUM_ROWS)


def test_running_sums_evaluate_expensive_input_once(spark):
    cheap_df = make_synthetic_ratings(spark, "id % 3")
    expensive_df, rows_read = with_row_counter(cheap_df)
    args = "movie_id", "rated_at", {"total": "rating"}
    result = running.add_exclusive_running_sums(
        expensive_df, *args, running.sample_events(cheap_df), carry_from=cheap_df
    )
    assert_same_rows(result, running.add_exclusive_running_sums(cheap_df, *args))
    assert rows_read.value == NUM_ROWS


@pytest.mark.parametrize(
    "sampled", ["false", "movie_id = 1", "movie_id > 2", "user_id = 8"]
)
def test_running_sums_do_not_depend_on_the_sample(spark, sampled):
    events = make_synthetic_ratings(spark, "id % 3")
    sample = running.sample_events(
        make_synthetic_ratings(spark, "id % 7").filter(sampled)
    )
    window_spec = "PARTITION BY movie_id ORDER BY year(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    assert_same_rows(
        running.add_exclusive_running_sums(
            events, "movie_id", "rated_at", {"total": "rating"}, sample
        ),
        events.selectExpr("*", f"zeroifnull(sum(rating) OVER ({window_spec}))"),
    )


def test_point_in_time_features_handle_null_duplicate_and_extreme_rows_at_range_boundaries(
    spark,
):
    min_long, max_long = -(2**63), 2**63 - 1
    earliest = "-0044-03-15 12:00:00"
    dst_gap = "2021-03-14 02:30:00.000001"
    latest = "+12345-01-01 00:00:00"
    complete_rows = [
        (min_long, max_long, 1.0, earliest),
        (min_long, max_long, 1.0, earliest),
        (min_long, max_long, -2.0, dst_gap),
        (7, max_long, 9.0, latest),
    ]
    null_rows = [
        (None, max_long, 5.0, earliest),
        (min_long, None, 5.0, earliest),
        (min_long, max_long, None, earliest),
        (min_long, max_long, 5.0, None),
    ]
    tag_rows = [
        (1, max_long, None, earliest),
        (1, max_long, "again", dst_gap),
        (None, max_long, "x", earliest),
        (2, max_long, "x", None),
    ]
    ratings = create_typed_df(spark, complete_rows + null_rows, RATING_SCHEMA)
    tags = create_typed_df(spark, tag_rows, SCHEMAS["movie_tags"])
    with settings(spark, {TASK_ROWS_SETTING: "1"}):
        assert_same_rows(
            features.point_in_time_features(ratings, tags).drop("rated_at"),
            [
                *[(min_long, max_long, 1.0, 0, None, 0, None, 0)] * 2,
                (min_long, max_long, -2.0, 2, 1.0, 2, 1.0, 1),
                (7, max_long, 9.0, 0, None, 3, 0.0, 1),
            ],
        )
    assert features.point_in_time_features(ratings.limit(0), tags).count() == 0


HEADERS = {
    "ratings": "user_id,movie_id,rating,rated_epoch",
    "ratings-alt": "user_id,movie_id,rating,rated_at",
}


def read_landed_files(root, folder):
    """Return the data lines of each non-hidden file, asserting it has a .csv suffix and the folder's header."""
    files = list((root / folder).glob("[!._]*"))
    assert {file.suffix for file in files} == {".csv"} and (
        root / folder / "_SUCCESS"
    ).exists()
    contents = [file.read_text().splitlines() for file in files]
    assert {lines[0] for lines in contents} == {HEADERS[folder]}
    return [lines[1:] for lines in contents]


def test_landing_scans_ratings_once(spark, lake, root):
    ratings, rows_read = with_row_counter(make_synthetic_ratings(spark))
    land_ratings(lake, ratings)
    assert rows_read.value == NUM_ROWS
    assert [sum(map(len, read_landed_files(root, folder))) for folder in HEADERS] == [
        NUM_ROWS,
        NUM_ROWS,
    ]


@pytest.mark.parametrize("rows_per_file", [0, 1, 3])
def test_landing_preserves_null_duplicate_and_extreme_rows_with_one_header_per_file(
    spark, lake, root, rows_per_file
):
    edge_cases = [
        (None, None, None, None),
        (-(2**63), 1, 1e-5, "1969-12-31 23:59:59.5"),
        (7, 2, 1e7, "2021-03-14 02:30:00"),
    ]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}):
        land_ratings(lake, create_typed_df(spark, edge_cases * 20, RATING_SCHEMA))
    prefixes = [r"\N,\N,\N", "-9223372036854775808,1,0.00001", "7,2,10000000.0"]
    timestamps = {
        "ratings": [r"\N", "-1", "1615689000"],
        "ratings-alt": [r"\N", "1969-12-31 23:59:59", "2021-03-14 02:30:00"],
    }
    for folder in HEADERS:
        files = read_landed_files(root, folder)
        assert sorted(sum(files, [])) == sorted(
            [f"{prefix},{ts}" for prefix, ts in zip(prefixes, timestamps[folder])] * 20
        )
        assert max(map(len, files)) <= (rows_per_file or 60)


def test_landing_empty_input_writes_header_in_each_folder(spark, lake, root):
    land_ratings(lake, create_small_df(spark, [], RATING_SCHEMA))
    assert [read_landed_files(root, folder) for folder in HEADERS] == [[[]], [[]]]


def delivery(spark, *messages):
    """Made-up messages ``(update_id, user_id, movie_id, rating, rated_at)``."""
    return create_typed_df(
        spark,
        [(update_id, "2025-01-01", *rest) for update_id, *rest in messages],
        SCHEMAS["rating_updates"],
    )


def test_rating_upsert_scans_each_load_once_and_uses_one_window(
    spark, lake, monkeypatch, capsys
):
    table = CurrentRatings(lake)
    table.seed(make_synthetic_ratings(spark))
    table.apply(delivery(spark, (1, 7, 7, 4.0, "2025-01-01")))
    monkeypatch.setattr(KeyedTable, "upsert", lambda _, df: df.explain())
    table.apply(delivery(spark, (2, 7, 7, 5.0, "2025-01-02")))
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Window ["), plan.count("LeftAnti")) == (
        2,
        1,
        0,
    )


@pytest.mark.parametrize(
    ("share", "loads"),
    [(100, 16), (100, 2), (0, 16)],
    ids=["changes", "folded", "new base"],
)
def test_upsert_keeps_latest_rating_with_null_duplicate_and_late_rows(
    spark, lake, monkeypatch, share, loads
):
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_SHARE", share)
    monkeypatch.setattr(KeyedTable, "MAX_CHANGE_LOADS", loads)
    seed_rows = [
        (1, 1, 5.0, "2020"),
        (1, 1, 5.0, "2020"),
        (2, 1, 5.0, None),
        (3, 1, 2.0, "2020"),
        (None, 1, 1.0, "2020"),
    ]
    first_batch = [
        (1, 1, 1, 4.0, "2021"),
        (1, 1, 1, 4.0, "2021"),
        (2, 2, 1, None, None),
        (3, 1, None, 1.0, "2021"),
    ]
    second_batch = [(4, 1, 1, -1.0, "2021"), (5, 4, 1, None, "2010")]
    late_batch = [
        (6, 1, 1, 3.0, "2019"),
        (0, 2, 1, 3.0, None),
        (7, 3, 1, 3.0, None),
        (8, 4, 1, 3.0, None),
    ]
    table = CurrentRatings(lake)
    table.seed(create_typed_df(spark, seed_rows, RATING_SCHEMA))
    for messages in (first_batch, second_batch, [], late_batch, first_batch):
        table.apply(delivery(spark, *messages))
    assert_same_rows(
        table.read().selectExpr(
            "user_id", "movie_id", "rating", "year(rated_at)", "update_id"
        ),
        [
            (1, 1, -1.0, 2021, 4),
            (2, 1, None, None, 2),
            (3, 1, 2.0, 2020, None),
            (4, 1, None, 2010, 5),
        ],
    )
