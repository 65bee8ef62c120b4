"""Tests for reading text file directories and line archives."""

from __future__ import annotations

import gzip

import pytest

from reelyard.session import settings, create_small_df
from reelyard.sources import layouts, lines
from reelyard.sources.datasets import LINE_ARCHIVE_SCHEMA
from reelyard.sources.delimited import TextLayout, read_delimited
from reelyard.sources.text_tables import drop_text_table, register_text_table
from tests import samples
from tests.compare import assert_same_rows


def read(lake, header):
    """Return the sorted data lines under ``in``, asserting that a direct read matches an external table read."""
    direct_lines = sorted(
        row.line
        for row in lines.read_lines(lake.spark, lake.path("in"), header).collect()
    )
    single_column_layout = TextLayout({"line": "string"}, separator="\n", header=header)
    register_text_table(lake, f"header_{header}", lake.path("in"), single_column_layout)
    assert (
        sorted(row.line for row in lake.table(f"header_{header}").collect())
        == direct_lines
    )
    return direct_lines


@pytest.mark.parametrize(
    ("content", "below_header"),
    [
        ("head\na\nb", ["a", "b"]),
        ("head\r\na\r\n\r\nb\r\n", ["a", "b"]),
        ("a\na\nhead\n", ["a", "head"]),
        ("head\n", []),
        ("\nhead\na\n", ["a", "head"]),
        (" \n\t\na\n", ["\t", "a"]),
        ('head\n  \n"a\x01b\n\x00c\n#d\n', ["\x00c", "  ", '"a\x01b', "#d"]),
    ],
)
def test_header_option_skips_only_first_line_of_each_file(
    lake, root, content, below_header
):
    samples.write_files(root, {"in/one.csv": content, "in/two.csv": content})
    assert read(lake, header=True) == sorted(below_header * 2)
    assert read(lake, header=False) == sorted(
        [line for line in content.replace("\r", "").split("\n") if line] * 2
    )


def test_header_is_skipped_once_across_input_splits(spark, lake, root):
    data_lines = [" " * 9 if i % 2 else f"line {i}" for i in range(400)]
    samples.write_files(root, {"in/large.csv": "\n".join(["head", *data_lines])})
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with settings(spark, small_split_conf):
        assert read(lake, header=True) == sorted(data_lines)
        ordered_df = lines.read_lines_with_position(
            spark, lake.path("in/large.csv")
        ).orderBy("position")
        assert [row.line for row in ordered_df.collect()] == ["head", *data_lines]


def test_reads_gzip_compressed_files(lake, root):
    (root / "in").mkdir(parents=True)
    (root / "in/packed.csv.gz").write_bytes(gzip.compress(b"head\na\n \n"))
    assert read(lake, header=True) == [" ", "a"]


@pytest.mark.parametrize(
    ("content", "found"),
    [
        ("head\n", []),
        ("head\na\n", ["a"]),
        ("head\n \n", [" "]),
        ("head" + "\n" * 500 + "a", ["a"]),
    ],
    ids=["no data", "data", "white space", "data far down"],
)
def test_peek_lines_returns_data_line_when_present(spark, lake, root, content, found):
    samples.write_files(
        root,
        {"in/only-header.csv": "a much longer header line\n", "in/other.csv": content},
    )
    rows = lines.peek_lines(spark, lake.path("in"), header=True).collect()
    assert [(row.file.rpartition("/")[2], row.line) for row in rows] == [
        ("other.csv", line) for line in found
    ]


def test_archive_reader_skips_lowest_position_per_file_as_header(spark):
    rows = [
        (9, "a", "kept\r"),
        (-5, "a", "head"),
        (2**40, "b", ""),
        (2**41, "b", " "),
        (3, "c", "x"),
        (4, "c", "\r"),
    ]
    assert_same_rows(
        lines.read_archive_lines(
            create_small_df(spark, rows, LINE_ARCHIVE_SCHEMA), True
        ),
        [("a", "kept"), ("b", " ")],
    )


def test_only_quoted_layout_preserves_delimiters_inside_quotes(spark, sample_lake):
    unquoted_by_id, quoted_by_id = (
        {
            row.movie_id: row[1:]
            for row in read_delimited(
                spark, sample_lake.path("movies"), layout
            ).collect()
        }
        for layout in (layouts.MOVIES, layouts.MOVIES_QUOTED)
    )
    assert unquoted_by_id[2] == ('"Signal', ' The (2004)"')
    assert quoted_by_id[2] == ("Signal, The (2004)", "Sci-Fi")
    assert quoted_by_id[3] == ('The "Blue" Moon (2010)', "Comedy|Sci-Fi")


@pytest.mark.parametrize("separator", ["|", "\t", ";", "^"])
@pytest.mark.parametrize("quoted", [False, True])
def test_supports_custom_delimiters(spark, lake, root, separator, quoted):
    samples.write_files(root, {"in/a": f'1{separator}a,b\n2{separator}"c"\n'})
    df = read_delimited(
        spark,
        lake.path("in"),
        TextLayout({"n": "int", "s": "string"}, separator, quoted=quoted),
    )
    assert_same_rows(df, [(1, "a,b"), (2, "c" if quoted else '"c"')])


def test_text_table_reads_in_place_picks_up_new_files_and_keeps_data_on_drop(
    sample_lake, root
):
    def register_ratings_table():
        register_text_table(
            sample_lake, "ratings", sample_lake.path("ratings"), layouts.RATINGS
        )
        return sample_lake.table("ratings")

    assert register_ratings_table().count() == 15
    metadata_path = f"{sample_lake.database}.db/_tables/ratings/000000.json"
    assert {
        str(path.relative_to(root)) for path in root.rglob("[!.]*") if path.is_file()
    } == {*samples.FILES, metadata_path}

    samples.write_files(root, {"ratings/more.csv": samples.MORE_RATINGS})
    assert register_ratings_table().count() == 16

    drop_text_table(sample_lake, "ratings")
    assert sample_lake.spark.catalog.listTables(sample_lake.database) == []
    assert samples.list_data_files(root / "ratings") == ["more.csv", "ratings.csv"]
