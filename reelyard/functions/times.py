"""Functions for ``timestamp_ntz`` values, interpreted as UTC.

Spark's built-in epoch and formatting functions use the session time zone and shift timestamps
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    hour,
    minute,
    month,
    second,
    substring_index,
    unix_date,
    year,
)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounded down."""
    days = unix_date(timestamp.cast("date")).cast("long")
    return (
        days * 86400
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def epoch_year(seconds: Column) -> Column:
    """Extract the calendar year from Unix epoch seconds."""
    return year(date_from_unix_date(floor(seconds / 86400).cast("int")))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def month_index(timestamp: Column) -> Column:
    """Return a sequential month index in which consecutive calendar months differ by one."""
    date = timestamp.cast("date")
    return year(date) * 12 + month(date) - 1
