"""Audits for silent data loss when the raw folders are parsed with their declared layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    struct,
    when,
    zeroifnull,
)

from reelyard.functions.fields import NULL_MARKER, cast_field_sql
from reelyard.functions.times import epoch_seconds
from reelyard.functions.titles import in_genre
from reelyard.operators.differences import count_by_key_per_table
from reelyard.operators.films import drop_null_rows
from reelyard.operators.skew import join_skewed
from reelyard.sources import layouts
from reelyard.sources.delimited import TextLayout, parse_lines


def find_misparsed_comma_titles(
    movie_lines: DataFrame, ratings: DataFrame, genre: str
) -> DataFrame:
    """Return movie lines that a plain comma split drops from a genre (``lost``) or adds to it (``gained``).

    A comma in a quoted title shifts the rest of the title into the genres field. ``rating_rows`` is
    the number of ratings affected by each line.
    """
    quoted_df = parse_lines(
        movie_lines.filter(col("line").contains('"')),
        layouts.MOVIES_QUOTED,
        keep=["line"],
    )
    plain_layout = TextLayout(
        {
            f"plain_{name}": type_name
            for name, type_name in layouts.MOVIES.columns.items()
        }
    )
    comparison_df = parse_lines(
        quoted_df, plain_layout, keep=["movie_id", "title", "genres"]
    )
    in_genre_quoted, in_genre_plain = (
        in_genre(col(name), genre).eqNullSafe(True)
        for name in ("genres", "plain_genres")
    )
    misparsed_df = comparison_df.filter(in_genre_quoted != in_genre_plain)
    return join_skewed(
        misparsed_df, ratings.groupBy("movie_id").count(), "movie_id", "left"
    ).select(
        when(in_genre_quoted, "lost").otherwise("gained").alias("effect"),
        "movie_id",
        "title",
        "genres",
        "plain_genres",
        zeroifnull("count").alias("rating_rows"),
    )


def measure_half_star_loss(rating_lines: DataFrame) -> DataFrame:
    """Compare each movie's average rating with and without truncating the ratings to integers."""
    fields = parse_lines(
        rating_lines,
        TextLayout({"user_id": "int", "movie_id": "int", "stars": "string"}),
    )
    typed_ratings = fields.selectExpr(
        "movie_id",
        "stars",
        f"{cast_field_sql('stars', 'int')} AS whole",
        f"{cast_field_sql('stars', 'double')} AS exact",
    )
    return (
        drop_null_rows(typed_ratings, "movie_id", "whole")
        .groupBy("movie_id")
        .agg(
            count("*").alias("rating_count"),
            count_if(col("stars").rlike(r"\.0*[1-9]")).alias("cut_count"),
            avg("whole").alias("whole_avrating"),
            avg("exact").alias("exact_avrating"),
        )
    )


def count_unreadable_fields(lines: DataFrame, layout: TextLayout) -> DataFrame:
    """Count the nulls that plain parsing silently produces, by file, declared column and cause.

    A field is ``missing`` if the line is too short, ``marked_null`` if it holds the null marker, or
    ``unreadable`` if the cast fails. ``example`` is the lexicographically smallest unreadable value.
    """
    fields = lines.selectExpr("file", layout.fields_sql())
    findings = []
    for index, type_name in enumerate(layout.columns.values()):
        raw = get("fields", index)
        typed = expr(cast_field_sql(f"get(fields, {index})", type_name))
        problem = (
            when(raw.isNull(), "missing")
            .when(raw == NULL_MARKER, "marked_null")
            .otherwise("unreadable")
        )
        finding = when(
            typed.isNull(), struct(problem.alias("problem"), raw.alias("text"))
        )
        findings.append(finding.alias(f"finding_{index}"))
    # Valid lines have no findings, so they aggregate to one row per file before the columns are unpivoted.
    finding_counts = (
        fields.groupBy("file", *findings)
        .count()
        .toDF("file_name", *layout.columns, "lines")
    )
    unpivoted = finding_counts.unpivot(
        ["file_name", "lines"], list(layout.columns), "column_name", "finding"
    )

    def value_if_problem(problem: str, col_name: str) -> Column:
        return when(col("finding.problem") == problem, col(col_name))

    return unpivoted.groupBy("file_name", "column_name").agg(
        F.sum("lines").alias("row_count"),
        *(
            zeroifnull(F.sum(value_if_problem(kind, "lines"))).alias(kind)
            for kind in ("missing", "marked_null", "unreadable")
        ),
        F.min(value_if_problem("unreadable", "finding.text")).alias("example"),
    )


def diff_rating_folders(main_df: DataFrame, alt_df: DataFrame) -> DataFrame:
    """Return the ratings whose row counts differ between the main and alternate rating tables."""
    alt_df = alt_df.withColumn("rated_epoch", epoch_seconds(col("rated_at")))
    counts = count_by_key_per_table(
        list(layouts.RATINGS.columns), main_count=main_df, alt_count=alt_df
    )
    return drop_null_rows(counts, "movie_id").filter(
        col("main_count") != col("alt_count")
    )
