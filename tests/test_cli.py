"""End-to-end tests for every CLI command, from argument parsing to the output in the lake."""

from __future__ import annotations

from pathlib import Path

import pytest

from reelyard.cli import main
from reelyard.commands import MODELS, STREAMS, discover_queries
from reelyard.plans import queries_sql as flows_sql
from reelyard.plans.reopen import reopen_lakes
from reelyard.reports import queries_sql as reports_sql
from reelyard.session import materialize, get_shared_folder
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(lake, root):
    return lambda *args: main([*args, "--lake", str(root), "--database", lake.database])


def test_validation_errors_are_reported_without_traceback(sample_lake, run, capsys):
    assert run("export") == 2
    assert "has not been stored" in capsys.readouterr().err
    assert run("extract", "--genre", "../elsewhere") == 2


def test_lake_argument_is_required():
    with pytest.raises(SystemExit):
        main(["build"])


def test_run_all_executes_every_flow(sample_lake, root, run, capsys):
    assert run("run-all", "--extract-database", f"{sample_lake.database}_x") == 0
    assert "published" in capsys.readouterr().out
    assert run("verify") == 0
    assert (root / "scifi/scifi-movies.csv.gz").exists() and (
        root / "Comedy/comedy-films.tsv"
    ).exists()


def test_reopen_registers_all_tables_without_writing_files(
    spark, sample_lake, root, run, odd_dir
):
    build_lake = sample_lake
    extract_lake = sample_lake.with_database(f"{sample_lake.database}_x")
    assert (
        run("build", "--genre", "Action")
        == run("build", "--replace")
        == run("ingest", "ratings")
        == 0
    )
    assert (
        run("run-all", "--extract-database", extract_lake.database)
        == run("export", "--format", "json")
        == 0
    )
    assert (
        run("merge", "movies", f"{odd_dir}/movie_updates.parquet", "--data", odd_dir)
        == 0
    )
    names = [
        build_lake.qualified(name)
        for name in ("ratings", "scifi", "export", "clean_ratings", "movie_catalog")
    ]
    names += [extract_lake.qualified(name) for name in ("ratings", "comedy")]
    before = {
        name: (spark.table(name).dtypes, spark.table(name).collect()) for name in names
    }
    files = set(root.rglob("*"))

    build_lake.close()
    extract_lake.close()
    assert set(reopen_lakes(spark, str(root))) == {
        build_lake.database,
        extract_lake.database,
    }
    assert set(root.rglob("*")) == files
    for name, (dtypes, rows) in before.items():
        assert spark.table(name).dtypes == dtypes
        assert_same_rows(spark.table(name), rows)

    extract_lake.close()
    assert run("sql", f"SELECT count(*) AS n FROM {extract_lake.database}.comedy") == 0
    assert [file.read_text() for file in root.glob("results/*/*.csv")] == ['"n"\n"2"\n']


def test_file_commands(sample_lake, root, run):
    statement = f"SELECT count(*) FROM {sample_lake.database}.movies"
    assert [
        run("ingest", "movies"),
        run("load"),
        run("watch"),
        run("sql", statement),
    ] == [0] * 4
    assert (
        sample_lake.table("clean_movies").count(),
        sample_lake.table("loaded_ratings").count(),
    ) == (13, 15)
    assert_same_rows(
        sample_lake.table("scifi_live").drop("rating_count"),
        samples.EXPECTED_SCIFI_ROWS,
    )
    assert [file.read_text() for file in root.glob("results/*/*.csv")] == [
        '"count(1)"\n"13"\n'
    ]


def test_extract_requests_runs_on_unpacked_and_landed_data(lake, root, run, odd_dir):
    assert run("unpack", f"{odd_dir}/movie_lines.parquet", "movies") == 0
    assert run("land", f"{odd_dir}/ratings.parquet") == 0
    assert run("extract-requests", f"{odd_dir}/genre_requests.parquet") == 0
    assert (
        lake.table("again").count()
        == (root / "Sci-Fi/again-films.tsv").read_bytes().count(b"\n")
        > 0
    )


def test_feed_commands(lake, run, odd_dir):
    rating_args, movie_args = (
        [f"{odd_dir}/{feed}_updates.parquet", "--data", odd_dir]
        for feed in ("rating", "movie")
    )
    assert (
        run("merge", "movies", *movie_args)
        == run("merge", "ratings", *rating_args)
        == 0
    )
    assert run("refresh", *rating_args) == run("retrain", *rating_args) == 0
    assert_matches_sql(
        lake.table("movie_catalog"), flows_sql.UPSERT_MOVIE_CATALOG, odd_dir
    )
    assert_matches_sql(lake.table("current_ratings"), flows_sql.UPSERT_RATINGS, odd_dir)
    assert_matches_sql(lake.table("scifi_fed"), flows_sql.REFRESH_GENRE_TABLE, odd_dir)
    assert lake.table("rating_model_decisions").count() == 1


def test_all_streams_can_share_a_lake(lake, run, odd_dir):
    assert [run("follow", stream, "--data", odd_dir) for stream in STREAMS] == [
        0
    ] * len(STREAMS)
    tables = [
        "landed_updates",
        "latest_ratings",
        "rating_sessions",
        "daily_genre_activity",
        "tagged_ratings",
    ]
    assert not any(lake.table(table).isEmpty() for table in [*tables, "scifi_streamed"])


def test_trained_models_are_saved_to_lake(root, run, odd_dir):
    assert [run("train", model, "--data", odd_dir) for model in MODELS] == [0] * len(
        MODELS
    )
    saved_models = sorted(
        version.parent.name for version in root.glob("*.db/*/load_no=*")
    )
    assert saved_models == [
        "film_average_model",
        "film_genre_model",
        "rating_model",
        "rating_model",
        "taste_segments",
    ]


def test_named_query_exports_result_and_leaves_shared_folder_unchanged(
    spark, lake, run, odd_dir
):
    unrelated_df = materialize(spark.range(3))
    before = set(Path(get_shared_folder(spark)).iterdir())
    assert run("query", "linked_title_groups", "--data", odd_dir) == 0
    assert_matches_sql(
        lake.table("linked_title_groups"), reports_sql.LINKED_TITLE_GROUPS, odd_dir
    )
    assert set(Path(get_shared_folder(spark)).iterdir()) == before
    assert unrelated_df.count() == 3


def test_every_named_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name, query in discover_queries().items()
        if not query.__doc__ or f"`{name}`" not in readme
    ] == []
