"""Test the build, export and extract flows against the hand-written sample lake."""

from __future__ import annotations

import gzip

import pytest

from reelyard import Lake
from reelyard.operators.genre_ratings import genre_ratings
from reelyard.plans.build import build, build_all_genres, read_genre
from reelyard.plans.export import export, verify
from reelyard.plans.extract import (
    ExtractSpec,
    extract,
    write_extracts,
    extract_requests,
)
from reelyard.plans.queries import locate_table_file
from reelyard.plans.run_all import AllFlows
from reelyard.session import create_small_df
from reelyard.sinks.exports import publish_file
from reelyard.sinks.formats import COMMA_TEXT, JSON_LINES, QUOTED_CSV
from reelyard.sources import layouts
from reelyard.sources.datasets import MOVIE_SCHEMA, SCHEMAS
from reelyard.sources.delimited import read_delimited
from reelyard.sql_fragments import lines
from tests import samples
from tests.compare import assert_same_rows, connect_duckdb
from tests.failures import run_with_rename_failure

ALL_OUTPUTS = {
    **{
        "build_movies": 13,
        "build_ratings": 15,
        "extract_movies": 14,
        "extract_ratings": 16,
    },
    **{"scifi": 8, "export": 8, "published": 8, "comedy": 2},
}


def get_file_mtimes(root):
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


def make_all_flows(lake, **kwargs):
    return AllFlows(lake, lake.with_database(f"{lake.database}_x"), **kwargs)


def test_build_writes_genre_table(sample_lake):
    build(sample_lake)
    assert_same_rows(sample_lake.table("scifi"), samples.EXPECTED_SCIFI_ROWS)


def test_quoted_layouts_preserve_commas_in_titles_and_fractional_ratings(
    spark, sample_lake
):
    movies = read_delimited(spark, sample_lake.path("movies"), layouts.MOVIES_QUOTED)
    ratings = read_delimited(spark, sample_lake.path("ratings"), layouts.RATINGS_QUOTED)
    averages = {
        row.title: row.avrating
        for row in genre_ratings(movies, ratings, "Sci-Fi", keep_year=True).collect()
    }
    assert averages["Signal, The (2004)"] == 5.0
    assert averages["The Blue Moon (2010)"] == 0.5
    assert "Love, Sci-Fi Style (1988)" not in averages


def test_rebuild_is_noop_unless_replace_is_set(sample_lake, root):
    build(sample_lake)
    samples.write_files(root, {"ratings/more.csv": samples.MORE_RATINGS})
    before = get_file_mtimes(root)
    assert_same_rows(build(sample_lake), samples.EXPECTED_SCIFI_ROWS)
    assert_same_rows(
        build(samples.simulate_restart(sample_lake)), samples.EXPECTED_SCIFI_ROWS
    )
    assert get_file_mtimes(root) == before
    assert sample_lake.table("ratings").count() == 16

    assert run_with_rename_failure(
        lambda: build(sample_lake, replace=True), at_rename=1
    )
    assert_same_rows(sample_lake.table("scifi"), samples.EXPECTED_SCIFI_ROWS)
    assert_same_rows(
        build(sample_lake, replace=True),
        [*samples.EXPECTED_SCIFI_ROWS, samples.NEWLY_RATED_ROW],
    )


def test_failed_build_leaves_no_table_and_succeeds_on_retry(sample_lake):
    assert run_with_rename_failure(lambda: build(sample_lake), at_rename=1)
    assert not sample_lake.has_table("scifi")
    sample_lake.drop("movies")
    assert_same_rows(build(sample_lake), samples.EXPECTED_SCIFI_ROWS)


@pytest.mark.parametrize(
    "flow", [build, lambda lake: extract(lake, "Comedy", "comedy")]
)
def test_missing_input_folder_fails_before_creating_database(spark, lake, root, flow):
    samples.write_files(root, {"movies/movies.csv": samples.MOVIES})
    with pytest.raises(FileNotFoundError, match="ratings"):
        flow(lake)
    assert not spark.catalog.databaseExists(lake.database)


def test_genre_pattern_is_safe_from_sql_injection(sample_lake):
    assert build(sample_lake, "x' OR true OR '", "none").count() == 0
    assert_same_rows(
        build(sample_lake, "(?i)^sci-fi$", "any_case").filter("year = '2003'"),
        [("Lower ", "2003", 5.0)],
    )


def test_export_writes_table_and_publishes_single_file(sample_lake, root):
    with pytest.raises(LookupError):
        export(sample_lake)
    build(sample_lake)
    result = export(samples.simulate_restart(sample_lake))
    assert_same_rows(sample_lake.table("export"), samples.EXPECTED_SCIFI_ROWS)
    assert_same_rows(result.published, samples.EXPECTED_SCIFI_ROWS)
    assert b"Static ,1999,\\N\n" in gzip.decompress(
        (root / "scifi/scifi-movies.csv.gz").read_bytes()
    )

    assert_same_rows(
        export(sample_lake, file_format=JSON_LINES).table, samples.EXPECTED_SCIFI_ROWS
    )
    assert samples.list_data_files(root / "scifi") == [
        "scifi-movies.csv.gz",
        "scifi-movies.json.gz",
    ]


def test_verify_detects_missing_and_extra_rows_in_published_file(sample_lake):
    stored_df = build(sample_lake)
    export(sample_lake)
    assert_same_rows(verify(sample_lake), [("export", 8, 0, 0), ("published", 8, 0, 0)])
    modified_df = stored_df.filter("year != '1999'").union(
        stored_df.filter("year = '2015'")
    )
    publish_file(sample_lake, modified_df, "scifi/scifi-movies.csv.gz", COMMA_TEXT)
    assert_same_rows(verify(sample_lake), [("export", 8, 0, 0), ("published", 7, 2, 1)])


@pytest.mark.parametrize(
    ("parameters", "reason"),
    [
        ({"folder": "scifi"}, "inside the export folder"),
        ({"table": "export", "publish_as": "other/file.gz"}, "onto itself"),
        ({"folder": "ratings"}, "overlaps an input"),
        ({"folder": ""}, "below the lake root"),
        ({"file_format": QUOTED_CSV}, "as one file"),
    ],
)
def test_unsafe_exports_are_rejected_before_writing(
    sample_lake, root, parameters, reason
):
    before = get_file_mtimes(root)
    with pytest.raises(ValueError, match=reason):
        export(sample_lake, **parameters)
    assert get_file_mtimes(root) == before


def test_exporting_empty_table_removes_stale_rows(sample_lake):
    build(sample_lake)
    export(sample_lake)
    build(sample_lake, "Puppetry", replace=True)
    result = export(sample_lake)
    assert result.table.count() == result.published.count() == 0


def test_extract_file_is_sorted_with_full_precision_while_table_truncates_ratings(
    sample_lake, root
):
    extract_df = extract(sample_lake, "Sci-Fi", "scifi")
    written = (root / "Sci-Fi/scifi-films.tsv").read_text().split("\n")
    expected = [
        f"{title}\t{year}\t{'' if mean is None else mean}"
        for title, year, mean in samples.EXPECTED_SCIFI_ROWS
    ]
    assert written[:6] == expected[:6]
    assert sorted(written[6:]) == ["", "\t\t1.0", "\t\t2.0"]
    assert {("Distant", None, 4), ("Orbit ", 1999, 3), ("Static ", 1999, None)} < set(
        extract_df.collect()
    )


def test_extract_rerun_overwrites_file_without_recreating_table(
    spark, sample_lake, root
):
    extract(sample_lake, "Sci-Fi", "scifi")
    name = sample_lake.qualified("scifi")
    spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ('from' = 'first run')")
    samples.write_files(root, {"ratings-alt/more.csv": samples.MORE_RATINGS})
    assert extract(sample_lake, "Sci-Fi", "scifi").count() == 9
    assert samples.list_data_files(root / "Sci-Fi") == ["scifi-films.tsv"]
    assert spark.sql(f"SHOW TBLPROPERTIES {name} ('from')").first().value == "first run"


def test_extract_accepts_regex_genre_with_explicit_folder(sample_lake, root):
    assert (
        extract(
            sample_lake, "^Com.*y$", "pure", keep_year=True, folder="pure-comedy"
        ).count()
        == 1
    )
    assert (
        root / "pure-comedy/pure-films.tsv"
    ).read_text() == "Picnic (1999)\t1999\t5.0\n"


@pytest.mark.parametrize(
    "extracts",
    [
        *(
            [ExtractSpec(genre, "t")]
            for genre in (
                "movies",
                "ratings-alt",
                "../Up",
                "a/b",
                "Action(",
                ".*",
                "",
                None,
            )
        ),
        *(
            [ExtractSpec("Comedy", table)]
            for table in ("movies", "RATINGS", "a b", "x`; DROP", "")
        ),
        [ExtractSpec("Comedy", "a"), ExtractSpec("Comedy", "b")],
        [ExtractSpec("Comedy", "a"), ExtractSpec("Action", "A")],
    ],
)
def test_unsafe_extracts_are_rejected_before_writing(sample_lake, root, extracts):
    before = get_file_mtimes(root)
    with pytest.raises(ValueError):
        write_extracts(sample_lake, extracts)
    assert get_file_mtimes(root) == before


def test_extract_rejects_folder_containing_other_data(sample_lake):
    extract(sample_lake, "Comedy", "first")
    with pytest.raises(ValueError, match="holds other data"):
        extract(sample_lake, "Comedy", "second")


def test_requests_are_processed_or_rejected_with_reason(spark, sample_lake, root):
    requests = [("both", "Comedy|Action"), ("none", "Puppetry"), ("twice", "Puppetry")]
    requests += [("out", "../x"), ("unset", None)]
    tables, rejected = extract_requests(
        sample_lake, create_small_df(spark, requests, SCHEMAS["genre_requests"])
    )
    assert {name: df.count() for name, df in tables.items()} == {"both": 3, "none": 0}
    assert (root / "Puppetry/none-films.tsv").read_bytes() == b""
    assert rejected == {
        "twice": "the genre is already extracted as none",
        "out": "the genre is not a list of words",
        "unset": "no genre is given",
    }


def test_requests_exceeding_batch_size_are_all_processed(spark, sample_lake):
    requests = [
        ("a", "Action"),
        ("c", "Comedy"),
        ("s", "Sci-Fi"),
        *((f"t{number}", None) for number in range(1_100)),
    ]
    requests_df = create_small_df(spark, requests, SCHEMAS["genre_requests"])
    assert len(extract_requests(sample_lake, requests_df)[1]) == 1_100
    tables, _ = extract_requests(
        sample_lake, requests_df.filter("genre IS NOT NULL"), requests_per_pass=2
    )
    assert {name: df.count() for name, df in tables.items()} == {"a": 1, "c": 2, "s": 8}


def test_file_backed_tables_expose_source_file_in_sql(spark, sample_lake):
    make_all_flows(sample_lake).run()

    def count_by_source_file(database, table):
        return spark.sql(
            f"SELECT _source_file, count(*) FROM {database}._{table}_traced GROUP BY 1"
        ).collect()

    assert count_by_source_file(sample_lake.database, "ratings") == [
        ("ratings/ratings.csv", 15)
    ]
    assert count_by_source_file(f"{sample_lake.database}_x", "comedy") == [
        ("Comedy/comedy-films.tsv", 2)
    ]
    for file_format in (COMMA_TEXT, JSON_LINES):
        export(sample_lake, file_format=file_format)
        assert {
            file[:12]
            for file, _ in count_by_source_file(sample_lake.database, "export")
        } == {"export/part-"}


def test_build_all_genres_supports_per_genre_reads_and_full_overwrite(spark, lake):
    ratings = create_small_df(
        spark, [(1, 4.5), (2, 2.0)], "movie_id bigint, rating double"
    )
    movies = create_small_df(
        spark,
        [(1, "A (2000)", "War|war|a/b"), (2, "B (2001)", "Drama|War")],
        MOVIE_SCHEMA,
    )
    build_all_genres(lake, movies, ratings)
    assert_same_rows(
        read_genre(lake, "War"), [("A ", "2000", 4.5), ("B ", "2001", 2.0)]
    )
    assert_same_rows(
        read_genre(samples.simulate_restart(lake), "a/b"), [("A ", "2000", 4.5)]
    )
    rebuilt_df = build_all_genres(lake, movies.filter("movie_id = 2"), ratings)
    assert_same_rows(rebuilt_df.select("genre"), [("Drama",), ("War",)])


@pytest.mark.parametrize("rename", [1, 2, 3, 4])
def test_failed_run_all_completes_after_restart(sample_lake, root, rename):
    assert run_with_rename_failure(make_all_flows(sample_lake).run, rename)
    assert not (root / "Comedy").exists()
    assert (
        dict(make_all_flows(samples.simulate_restart(sample_lake)).run().collect())
        == ALL_OUTPUTS
    )


@pytest.mark.parametrize(
    "parameters",
    [
        {"genre": "("},
        {"table": "export"},
        {"table": "movies"},
        {"extract": ExtractSpec("scifi", "x")},
    ],
)
def test_run_all_rejects_invalid_parameters_before_first_step(
    spark, sample_lake, parameters
):
    with pytest.raises(ValueError):
        make_all_flows(sample_lake, **parameters).run()
    assert not spark.catalog.databaseExists(sample_lake.database)


def test_build_and_extract_cannot_share_a_database(sample_lake):
    with pytest.raises(ValueError, match="two databases"):
        AllFlows(sample_lake, sample_lake).run()
    build(sample_lake)
    with pytest.raises(ValueError, match="declared differently"):
        extract(sample_lake, "Comedy", "comedy")


@pytest.mark.parametrize(
    ("folder", "database"),
    [("", "db"), ("/lake/*", "db"), ("/lake", "a.b"), ("/lake", None)],
)
def test_lake_rejects_invalid_root_or_database(spark, folder, database):
    with pytest.raises(ValueError):
        Lake(spark, folder, database)


def test_locate_table_file_returns_file_containing_data(spark, odd_dir, empty_dir):
    files_with_data = (
        connect_duckdb(odd_dir)
        .execute(f"SELECT DISTINCT file_name FROM {lines('rating_lines', True)}")
        .fetchall()
    )
    [located] = locate_table_file(spark, odd_dir).collect()
    assert tuple(located) in files_with_data
    assert locate_table_file(spark, empty_dir).count() == 0
