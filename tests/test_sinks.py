"""Tests for file formats, table exports and single-file publishing."""

from __future__ import annotations

import csv
import gzip
import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from reelyard import Lake
from reelyard.paths import LakePath
from reelyard.session import settings, create_small_df
from reelyard.sinks.exports import export_table, publish_file, save_result
from reelyard.sinks.formats import COMMA_TEXT, JSON_LINES, PARQUET, QUOTED_CSV, TAB_TEXT
from tests import samples
from tests.compare import assert_same_rows
from tests.failures import inject_task_failure, run_with_rename_failure
from tests.odd_data import TITLES

GENRE_TABLE_SCHEMA = "title string, year string, avrating double"


@pytest.fixture
def rows(spark):
    return create_small_df(
        spark,
        [("Static ", "1999", None), (None, "", 1 / 3), ('a\\b\t"c"', "x", 1e-5)],
        GENRE_TABLE_SCHEMA,
    )


@pytest.mark.parametrize(
    "file_format", [JSON_LINES, QUOTED_CSV, PARQUET], ids=lambda f: f.extension
)
def test_lossless_formats_round_trip_edge_case_values(spark, lake, file_format):
    texts = [
        *TITLES,
        None,
        "a\nb",
        "a\r\nb\r",
        "\\",
        '\\"',
        "null",
        "\N{LINE SEPARATOR}",
    ]
    values = [
        (2**60, text, 0.1 + 0.2, datetime(2021, 3, 14, 2, 30, 0, 123456))
        for text in texts
    ] + [(None,) * 4]
    df = create_small_df(
        spark, values, "id bigint, text string, number double, time timestamp_ntz"
    )
    assert_same_rows(export_table(lake, df, "out", file_format), values)


def test_comma_text_serialization(lake, root, rows):
    publish_file(lake, rows, "out/f.csv.gz", COMMA_TEXT)
    expected = 'Static ,1999,\\N\n\\N,,0.3333333333333333\na\\b\t"c",x,0.00001\n'
    assert gzip.decompress((root / "out/f.csv.gz").read_bytes()).decode() == expected


def test_tab_text_serialization(lake, root, rows):
    publish_file(lake, rows, "out/f.tsv", TAB_TEXT)
    assert (
        root / "out/f.tsv"
    ).read_text() == 'Static \t1999\t\n\t\t0.3333333333333333\na\\\\b\\t"c"\tx\t0.00001\n'


def test_json_lines_output_includes_null_fields(lake, root, rows):
    publish_file(lake, rows, "out/f.json.gz", JSON_LINES)
    with gzip.open(root / "out/f.json.gz") as lines:
        assert list(map(json.loads, lines)) == [row.asDict() for row in rows.collect()]


@pytest.mark.parametrize("title", ["a,b", "a\nb", "a\rb"])
def test_comma_text_rejects_values_containing_delimiters(spark, lake, root, title):
    with pytest.raises(Exception, match="cannot hold a comma or line break"):
        export_table(
            lake,
            create_small_df(spark, [(title, "", 1.0)], GENRE_TABLE_SCHEMA),
            "out",
            COMMA_TEXT,
        )
    assert not (root / "out").exists()


def test_publish_merges_all_partitions_in_order(spark, lake, root):
    df = spark.range(0, 3000, numPartitions=13)
    output_path = publish_file(lake, df, "out/f.csv.gz", COMMA_TEXT)
    assert gzip.decompress((root / "out/f.csv.gz").read_bytes()).split() == [
        b"%d" % n for n in range(3000)
    ]
    assert COMMA_TEXT.read(spark, output_path, df.schema).count() == 3000


def test_publish_renames_single_part_file_when_concat_is_unsupported(
    spark, tmp_path, monkeypatch
):
    renamed_paths = []
    original_move_to = LakePath.move_to
    monkeypatch.setattr(
        LakePath,
        "move_to",
        lambda source, target: (
            renamed_paths.append(source),
            original_move_to(source, target),
        ),
    )
    with settings(
        spark, {"fs.viewfs.mounttable.store.link./mounted": tmp_path.as_uri()}
    ):
        lake = Lake(spark, "viewfs://store/mounted/lake", "unused")
        publish_file(
            lake, spark.range(0, 3000, numPartitions=13), "out/f.tsv", TAB_TEXT
        )
    assert (tmp_path / "lake/out/f.tsv").read_text().split() == list(
        map(str, range(3000))
    )
    assert [source.name[:10] for source in renamed_paths] == ["part-00000"]


def test_publish_archives_only_files_not_written_by_current_run(lake, root, rows):
    for _ in range(3):
        publish_file(lake, rows, "out/f.tsv", TAB_TEXT)
    assert not (root / "_history").exists()
    (root / "out/f.tsv").write_text("edited by hand")
    publish_file(lake, rows, "out/f.tsv", TAB_TEXT)
    publish_file(lake.with_database("later_run"), rows.limit(0), "out/f.tsv", TAB_TEXT)
    assert sorted(
        file.read_text()[:6] for file in root.glob("_history/*/out/f.tsv")
    ) == ["Static", "edited"]


def test_publish_concatenates_part_files_when_concat_is_supported(
    spark, root, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "repartition", None)
    concat_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with settings(spark, concat_fs_conf):
        publish_file(
            Lake(spark, str(root), "unused"),
            spark.range(0, 9, numPartitions=12),
            "out/f.tsv",
            TAB_TEXT,
        )
    assert (root / "out/f.tsv").read_text().split() == list("012345678")


@pytest.mark.parametrize(
    "file_format", [COMMA_TEXT, JSON_LINES], ids=lambda f: f.extension
)
def test_publishing_empty_dataframe_overwrites_existing_file(
    lake, root, rows, file_format
):
    publish_file(lake, rows, "out/f.gz", file_format)
    publish_file(lake, rows.filter(lit(False)), "out/f.gz", file_format)
    assert gzip.decompress((root / "out/f.gz").read_bytes()) == b""
    assert samples.list_data_files(root / "out") == ["f.gz"]


def test_failed_or_interrupted_publish_preserves_existing_file(lake, root, rows):
    publish_file(lake, rows, "out/f.tsv", TAB_TEXT)
    original_bytes = (root / "out/f.tsv").read_bytes()
    with pytest.raises(Exception, match="task failed"):
        publish_file(lake, inject_task_failure(rows), "out/f.tsv", TAB_TEXT)
    for fail_at_rename in (1, 2):
        assert run_with_rename_failure(
            lambda: publish_file(lake, rows.limit(1), "out/f.tsv", TAB_TEXT),
            fail_at_rename,
        )
        assert (root / "out/f.tsv").read_bytes() == original_bytes
    assert list((root / "_staging").iterdir()) == []


def test_export_overwrites_directory_and_archives_previous_contents(lake, root, rows):
    export_table(lake, rows, "out", COMMA_TEXT)
    samples.write_files(
        root, {"out/leftover.txt": "x,y,1\n", "neighbour/keep.txt": "mine"}
    )
    assert_same_rows(
        export_table(lake, rows.limit(1), "out", JSON_LINES), rows.limit(1)
    )
    assert not (root / "out/leftover.txt").exists()
    assert (root / "neighbour/keep.txt").read_text() == "mine"
    assert len(list(root.glob("_history/*/out/leftover.txt"))) == 1


def test_failed_export_preserves_existing_table(lake, rows):
    export_table(lake, rows, "out", QUOTED_CSV)
    with pytest.raises(Exception, match="task failed"):
        export_table(lake, inject_task_failure(rows), "out", QUOTED_CSV)
    assert_same_rows(lake.table("out"), rows)


def test_export_splits_output_by_rows_per_file(spark, lake, root):
    assert (
        export_table(
            lake,
            spark.range(0, 100, numPartitions=1),
            "out",
            QUOTED_CSV,
            rows_per_file=30,
        ).count()
        == 100
    )
    assert len(samples.list_data_files(root / "out")) == 4


@pytest.mark.parametrize(
    "folder",
    [
        "",
        ".",
        "/",
        "..",
        "a/../..",
        "/elsewhere",
        "movies",
        "ratings/x",
        "x.db",
        "_history",
        "*",
    ],
)
def test_export_rejects_unsafe_output_paths(lake, root, rows, folder):
    with pytest.raises(ValueError):
        export_table(lake, rows, "out", PARQUET, folder)
    assert not root.exists()


def test_export_rejects_output_path_overlapping_input(lake, rows):
    exported_df = export_table(lake, rows, "first", PARQUET, "data/first")
    with pytest.raises(ValueError, match="overlaps an input"):
        export_table(lake, exported_df, "second", PARQUET, "data")


def test_export_does_not_drop_managed_table(lake, rows):
    lake.create_database()
    rows.write.saveAsTable(f"{lake.database}.out")
    with pytest.raises(ValueError, match="managed table"):
        export_table(lake, rows, "out", PARQUET)
    assert_same_rows(lake.table("out"), rows)


def test_save_result_writes_quoted_csv_to_separate_directories(lake, root):
    first_result_dir, result_df = save_result(
        lake,
        """SELECT 1 AS n, ' a,"b"\\n' AS s, '' AS e, string(NULL) AS z""",
        "results",
    )
    save_result(lake, "SELECT 2 AS n", "results")
    assert_same_rows(result_df, [(1, ' a,"b"\n', None, None)])
    [csv_path] = (root / "results" / first_result_dir.name).glob("*.csv")
    assert csv_path.read_text() == '"n","s","e","z"\n"1"," a,""b""\n","",""\n'
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file))[1] == ["1", ' a,"b"\n', "", ""]
    assert len(samples.list_data_files(root / "results")) == 2
