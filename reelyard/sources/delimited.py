"""Schema-on-read parsing of delimited text into typed rows using a declared layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.fields import (
    split_fields_sql,
    split_quoted_fields_sql,
    cast_field_sql,
)
from reelyard.functions.quoting import identifier
from reelyard.sources.lines import Paths, read_archive_lines, read_lines


@dataclass(frozen=True)
class TextLayout:
    """Schema and parsing options for delimited text. ``columns`` maps names to types in field order.

    By default, lines are split at every separator, quotes are ordinary characters, missing fields
    are null and extra fields are dropped. With ``quoted``, quotes are honoured, and a line with
    invalid quoting or the wrong number of fields is malformed.
    """

    columns: Mapping[str, str]
    separator: str = ","
    header: bool = False
    quoted: bool = False

    def fields_sql(self) -> str:
        """Return the SQL expression that splits ``line`` into a ``fields`` array, which is null if malformed."""
        if self.quoted:
            fields_expr = split_quoted_fields_sql(
                "line", self.separator, len(self.columns)
            )
        else:
            fields_expr = split_fields_sql("line", self.separator)
        # The generator blocks predicate pushdown, which would split each line again.
        return f"explode(array({fields_expr})) AS fields"

    def columns_sql(self) -> list[str]:
        """Return the SQL expressions that cast ``fields`` to the declared columns."""
        return [
            f"{cast_field_sql(f'get(fields, {index})', type_name)} AS {identifier(name)}"
            for index, (name, type_name) in enumerate(self.columns.items())
        ]


def inspect_lines(lines_df: DataFrame, layout: TextLayout) -> DataFrame:
    """Add the parsed columns and a ``malformed`` flag to every row of ``lines_df``."""
    split_df = lines_df.selectExpr("*", layout.fields_sql())
    return split_df.selectExpr(
        "*", *layout.columns_sql(), "fields IS NULL AS malformed"
    ).drop("fields")


def parse_lines(
    lines_df: DataFrame, layout: TextLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop malformed lines and return the parsed columns, followed by the columns in ``keep``."""
    return (
        inspect_lines(lines_df, layout)
        .filter("NOT malformed")
        .select(*layout.columns, *keep)
    )


def read_delimited(
    spark: SparkSession, paths: Paths, layout: TextLayout, with_file: bool = False
) -> DataFrame:
    """Read text files into typed rows, optionally with the source URL in a ``file`` column."""
    return parse_lines(
        read_lines(spark, paths, layout.header), layout, ["file"] if with_file else []
    )


def read_archive(archive_df: DataFrame, layout: TextLayout) -> DataFrame:
    """Parse a line archive into the same typed rows as its files, without extracting them."""
    return parse_lines(read_archive_lines(archive_df, layout.header), layout)
