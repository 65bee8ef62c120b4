"""Compare tables as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def count_by_key_per_table(key: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count rows per ``key`` value, including null, with one count column named after each table.

    Uses a single aggregation instead of a chain of full outer joins.
    """
    tagged_dfs = (
        df.select(*key, lit(index).alias("_table"))
        for index, df in enumerate(tables.values())
    )
    counts = [
        count_if(col("_table") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.union, tagged_dfs).groupBy(*key).agg(*counts)
