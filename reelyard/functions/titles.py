"""Functions for parsing movie titles, normally ``Name (YYYY)``, and pipe-delimited genres."""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    nullif,
    regexp_extract,
    split,
)

from reelyard.functions.text import drop_last_chars, remove, take_last_chars, trim


def full_title(title: Column) -> Column:
    """Remove double quotes from the title. The result is the grouping key for genre tables."""
    return remove(title, '"')


def strip_title_year(title: Column) -> Column:
    """Drop the last six characters, assumed to be ``(YYYY)``, without trimming whitespace."""
    return drop_last_chars(title, 6)


def extract_title_year(title: Column) -> Column:
    """Extract the year substring by position, without validation: ``Distant Stars`` returns ``Stars``."""
    return remove(take_last_chars(trim(title), 5), ")")


def release_year(title: Column) -> Column:
    """Parse the trailing ``(YYYY)`` of the trimmed title as an integer, or return null if it is absent."""
    return nullif(regexp_extract(trim(title), r"\(([0-9]{4})\)\z", 1), lit("")).cast(
        "int"
    )


def split_genres(genres: Column) -> Column:
    """Split a genres string into distinct, non-empty labels, preserving case and whitespace."""
    return array_distinct(array_remove(split(genres, r"\|"), ""))


def validate_genre_pattern(genre: str) -> str:
    """Return ``genre``, or raise ``ValueError`` if it is missing or not a valid Java regular expression."""
    if not isinstance(genre, str):
        raise ValueError(f"a genre pattern is needed, got {genre!r}")
    try:
        getattr(SparkSession.active()._jvm, "java.util.regex.Pattern").compile(genre)
    except IllegalArgumentException as error:
        raise ValueError(f"invalid genre pattern: {genre!r}") from error
    return genre


def in_genre(genres: Column, genre: str) -> Column:
    """Check whether the case-sensitive regex ``genre`` matches anywhere in the genres string."""
    return genres.rlike(validate_genre_pattern(genre))
