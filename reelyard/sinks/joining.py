"""Build single output files from Spark part files without passing data through the driver.

On file systems with block-level concat, such as HDFS, tasks write the parts in parallel: text and
gzip streams remain valid when concatenated. Otherwise each file is written by a single task.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, struct

from reelyard.paths import LakePath
from reelyard.sinks.formats import FileFormat

_PART_NUMBER = re.compile(r"part-(\d+)")


def write_single_file(
    df: DataFrame, staging: LakePath, file_format: FileFormat
) -> LakePath:
    """Write ``df`` to a single file under ``staging``, preserving row order."""
    if not staging.can_relink():
        indexed_df = df.select(
            monotonically_increasing_id().alias("position"), struct("*").alias("row")
        )
        df = indexed_df.repartition(1).sortWithinPartitions("position").select("row.*")
    file_format.write(df, staging / "parts")
    return _concat_part_files((staging / "parts").glob("part-*"))


def write_ordered_files(
    df: DataFrame,
    staging: LakePath,
    file_col: str,
    order_by: Sequence[Column | str],
    line_expr: Column,
) -> dict[str, LakePath]:
    """Write one sorted text file under ``staging`` per ``file_col`` value and return the paths keyed by value."""
    partitioned_df = (
        df.repartitionByRange(file_col, *order_by)
        if staging.can_relink()
        else df.repartition(file_col)
    )
    lines = partitioned_df.sortWithinPartitions(file_col, *order_by).select(
        file_col, line_expr.alias("value")
    )
    lines.write.option("maxRecordsPerFile", 0).partitionBy(file_col).text(
        str(staging / "parts")
    )
    parts_by_file = defaultdict(list)
    for part in (staging / "parts").glob("*/part-*"):
        parts_by_file[unquote(part.parent.name.partition("=")[2])].append(part)
    return {
        name: _concat_part_files(part_files)
        for name, part_files in parts_by_file.items()
    }


def _concat_part_files(part_files: Iterable[LakePath]) -> LakePath:
    """Concatenate a folder's part files in partition order and return the resulting path."""
    first, *rest = sorted(
        part_files, key=lambda part: int(_PART_NUMBER.match(part.name)[1])
    )
    if not any(part.size() for part in rest):
        return first
    merged_file = first.parent / "joined"
    merged_file.relink_from([part for part in (first, *rest) if part.size()])
    return merged_file
