"""Test column functions against known examples and Python reference implementations."""

from __future__ import annotations

import csv
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from reelyard.functions import text, times, titles
from reelyard.functions.fields import split_quoted_fields_sql, cast_field_sql
from reelyard.functions.quoting import identifier, quote_literal
from reelyard.session import create_small_df

few_large_batches = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def batches(strategy):
    return st.lists(strategy, min_size=40, max_size=40)


def evaluate(spark, values, *expressions, type_name="string"):
    """Evaluate expressions over ``values`` as column ``x``, returning a tuple per row (a scalar for one expression)."""
    rows = (
        create_small_df(spark, [(value,) for value in values], f"x {type_name}")
        .select(*expressions)
        .collect()
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


@pytest.mark.parametrize(
    ("type_name", "cases"),
    [
        (
            "int",
            {
                "4": 4,
                "4.": 4,
                "4.5": 4,
                "0.5": 0,
                "-1.9": -1,
                "+7": 7,
                "-2147483648": -(2**31),
                "0" * 30 + "1": 1,
            },
        ),
        (
            "int",
            dict.fromkeys(
                [
                    "",
                    "x",
                    "1e2",
                    ".5",
                    " 4",
                    "4 ",
                    "4\n",
                    '"4"',
                    "-",
                    "4.5.6",
                    r"\N",
                    None,
                ]
            ),
        ),
        ("int", {"2147483647": 2**31 - 1, "2147483648": None}),
        (
            "bigint",
            {
                "2147483648": 2**31,
                "9223372036854775807.9": 2**63 - 1,
                "9223372036854775808": None,
            },
        ),
        (
            "double",
            {
                "4.5": 4.5,
                "4.": 4.0,
                "-0.25": -0.25,
                "NaN": None,
                "1e2": None,
                "4d": None,
                "9" * 400: None,
            },
        ),
        ("string", {"": "", " a ": " a ", r"\N": None, r"\\N": r"\\N"}),
        (
            "varchar(3)",
            {
                "abcd": "abc",
                "\N{POPCORN}" * 4: "\N{POPCORN}" * 3,
                "a": "a",
                r"\N": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
                "2000-07-30 18:45:03.123456789": datetime(
                    2000, 7, 30, 18, 45, 3, 123456
                ),
                **dict.fromkeys(
                    [
                        "964982703",
                        "2000",
                        "2000-07-30",
                        "2001-02-29 00:00:00",
                        "2000-07-30 18:45:03Z",
                    ]
                ),
            },
        ),
    ],
)
def test_fields_are_cast_to_declared_type_or_null(spark, type_name, cases):
    assert evaluate(spark, cases, expr(cast_field_sql("x", type_name))) == list(
        cases.values()
    )


def test_unknown_field_type_is_rejected():
    with pytest.raises(ValueError, match="no type"):
        cast_field_sql("x", "array<int>")


@few_large_batches
@given(batches(st.text("0123456789.+- e", max_size=13)))
def test_integer_cast_matches_reference(spark, values):
    def parse_int(value):
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", value)
        return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None

    assert evaluate(spark, values, expr(cast_field_sql("x", "int"))) == list(
        map(parse_int, values)
    )


@few_large_batches
@given(batches(st.lists(st.text('ab,"\\$1 ', max_size=5), min_size=3, max_size=3)))
def test_quoted_fields_round_trip_through_csv(spark, records):
    class EchoBuffer:
        write = str

    lines = [
        csv.writer(EchoBuffer, lineterminator="").writerow(record) for record in records
    ]
    assert evaluate(spark, lines, expr(split_quoted_fields_sql("x", ",", 3))) == records


def test_invalid_quoting_or_field_count_returns_null(spark):
    lines = [
        "a,b",
        "a,b,c,d",
        'a,"b,c',
        'a,b"b,c',
        'a,"b"b,c',
        'a, "b",c',
        '"a,b,c"',
        'a,"b",c,',
    ]
    assert evaluate(spark, lines, expr(split_quoted_fields_sql("x", ",", 3))) == [
        None
    ] * len(lines)


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    line = '1,"' + 'a"",' * 200_000 + '",x'
    assert evaluate(spark, [line], expr(split_quoted_fields_sql("x", ",", 3))) == [
        ["1", 'a",' * 200_000, "x"]
    ]


def test_whitespace_matches_java_definition(spark):
    char_sql = "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')"
    whitespace_rows = (
        spark.range(0xD800)
        .filter(rf"{char_sql} RLIKE r'\p{{javaWhitespace}}'")
        .collect()
    )
    assert sorted(text.WHITE_SPACE) == sorted(chr(row.id) for row in whitespace_rows)


@few_large_batches
@given(batches(st.text('a9()" \t\xa0\N{EM SPACE}\N{POPCORN}', max_size=14)))
def test_titles_split_by_position(spark, values):
    def split_title(value):
        unquoted = value.replace('"', "")
        trimmed = unquoted.strip(text.WHITE_SPACE)
        return unquoted[:-6], trimmed[-5:].replace(")", "") if len(trimmed) >= 5 else ""

    title_col = titles.full_title(col("x"))
    assert evaluate(
        spark,
        values,
        titles.strip_title_year(title_col),
        titles.extract_title_year(title_col),
    ) == list(map(split_title, values))


def test_release_year_must_be_at_end_of_title(spark):
    cases = {
        "A (1999)": 1999,
        "A (1999) \t": 1999,
        **dict.fromkeys(["A (1999) B", "A (19999)", '"A (1999)"', None]),
    }
    assert evaluate(spark, cases, titles.release_year(col("x"))) == list(cases.values())


@pytest.mark.parametrize("pattern", ["Action(", "[a", None])
def test_invalid_genre_patterns_are_rejected(spark, pattern):
    with pytest.raises(ValueError, match="pattern"):
        titles.in_genre(col("genres"), pattern)


@few_large_batches
@given(batches(st.floats(allow_nan=False, allow_infinity=False)))
def test_doubles_round_trip_through_text_without_precision_loss(spark, values):
    formatted = evaluate(
        spark, values, text.format_decimal(col("x")), type_name="double"
    )
    assert evaluate(spark, formatted, expr(cast_field_sql("x", "double"))) == values


@few_large_batches
@given(batches(st.datetimes(min_value=datetime(1000, 1, 1))))
def test_timestamp_functions_ignore_session_time_zone(spark, values):
    values = [
        *values,
        datetime(2021, 3, 14, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    ts_col = col("x")
    actual = evaluate(
        spark,
        values,
        times.epoch_seconds(ts_col),
        times.format_timestamp(ts_col),
        type_name="timestamp_ntz",
    )
    second = timedelta(seconds=1)
    assert actual == [
        ((value - datetime(1970, 1, 1)) // second, f"{value:%Y-%m-%d %H:%M:%S}")
        for value in values
    ]


def test_relative_path_is_url_decoded_and_null_outside_root(spark):
    cases = {
        "s3a://b/my%20lake/x/a+b%25.csv": "x/a+b%.csv",
        "s3a://b/my%20lake2/a.csv": None,
    }
    assert evaluate(spark, cases, text.relative_path("x", "s3a://b/my lake")) == list(
        cases.values()
    )


def test_quoted_identifiers_and_literals_preserve_special_characters(spark):
    value = "it's a `back\\slash`\n\t\r ${spark.app.name}"
    row = spark.sql(f"SELECT {quote_literal(value)} AS {identifier('a`b c')}").first()
    assert row.asDict() == {"a`b c": value}
