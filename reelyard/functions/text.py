"""String functions. Lengths are measured in code points, and null inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from reelyard.functions.quoting import identifier, quote_literal

# ASCII whitespace control characters and Unicode separators, excluding non-breaking spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove(text: Column, substring: str) -> Column:
    """Remove all occurrences of ``substring`` from ``text``."""
    return replace(text, lit(substring))


def drop_last_chars(text: Column, count: int) -> Column:
    """Drop the last ``count`` characters of ``text``, returning an empty string if none remain."""
    return F.substring(text, 1, length(text) - count)


def take_last_chars(text: Column, count: int) -> Column:
    """Return the last ``count`` characters of ``text``, or an empty string if it is shorter than ``count``."""
    return when(length(text) < count, "").otherwise(F.substring(text, -count, count))


def escape_for_tabs(text: Column) -> Column:
    """Escape backslashes, tabs and line breaks so that ``text`` can be written as a TSV field."""
    for character, escape in (
        ("\\", r"\\"),
        ("\t", r"\t"),
        ("\n", r"\n"),
        ("\r", r"\r"),
    ):
        text = replace(text, lit(character), lit(escape))
    return text


def format_decimal(number: Column) -> Column:
    """Format a double so that it round-trips exactly, avoiding scientific notation, which text tables reject."""
    default_repr = number.cast("string")
    fixed_point = regexp_replace(format_string("%.340f", number), r"(?<=\d)0+\z", "")
    return when(default_repr.contains("E"), fixed_point).otherwise(default_repr)


def relative_path(file_url_col: str, folder: str) -> Column:
    """Decode a column of source file URLs into paths relative to ``folder``, or null for files outside it."""
    return expr(relative_path_sql(identifier(file_url_col), folder))


def relative_path_sql(file_url: str, folder: str) -> str:
    """Build the SQL equivalent of ``relative_path`` for use in view definitions."""
    prefix = f"{folder.rstrip('/')}/"
    path = f"url_decode(replace({file_url}, '+', '%2B'))"
    return f"IF(startswith({path}, {quote_literal(prefix)}), substr({path}, {len(prefix) + 1}), NULL)"
