"""Read the data lines of text files from a folder or a line archive.

Both readers return ``(file, line)`` for every non-empty line, without its line terminator, and can
skip each file's first line regardless of its content. A line archive is a table ``(line_id,
file_name, line)`` that stores source files as one row per line.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    substring_index,
)

from reelyard.paths import LakePath, escape_glob
from reelyard.session import (
    is_broadcastable,
    materialize,
    register_module_by_value,
    create_small_df,
)

register_module_by_value(__name__)

Paths = LakePath | str | Sequence[str]

# Extra lines that ``peek_lines`` reads to allow for headers and empty lines.
_PEEK_MARGIN = 100


def read_lines(spark: SparkSession, paths: Paths, header: bool) -> DataFrame:
    """Read the data lines of a folder, file or list of files in a single pass. ``file`` is the source URL."""
    is_header = _is_first_line() if header else lit(False)
    df = (
        _read_text(spark, paths)
        .select("_metadata.file_path", "value", is_header)
        .toDF("file", "line", "skipped")
    )
    return df.filter("NOT skipped AND line != ''").drop("skipped")


def read_lines_with_position(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return ``(file, position, line)`` for all lines, including empty ones. ``position`` orders each file's lines."""
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    return (
        _read_text(spark, paths)
        .select("_metadata.file_path", position, "value")
        .toDF("file", "position", "line")
    )


def peek_lines(
    spark: SparkSession, paths: Paths, header: bool, count: int = 1
) -> DataFrame:
    """Return ``count`` arbitrary data lines, falling back to a full scan if the first lines contain too few."""
    if header:
        head_df = read_lines_with_position(spark, paths).limit(count + _PEEK_MARGIN)
        numbered_df = head_df.withColumn(
            "line_no", row_number().over(Window.partitionBy("file").orderBy("position"))
        )
        rows = (
            numbered_df.filter("line_no > 1 AND line != ''")
            .select("file", "line")
            .take(count)
        )
        if len(rows) == count:
            return create_small_df(spark, rows, "file string, line string")
    return read_lines(spark, paths, header).limit(count)


def read_archive_lines(archive_df: DataFrame, header: bool) -> DataFrame:
    """Return the data lines of a line archive. ``file`` is the source file name."""
    if header:
        header_ids_df = (
            archive_df.groupBy("file_name")
            .agg(F.min("line_id").alias("line_id"))
            .select("line_id")
        )
        if not is_broadcastable(header_ids_df):
            # Spark estimates this at the archive's size. Materialize it so its actual size allows a broadcast join.
            header_ids_df = materialize(header_ids_df)
        archive_df = archive_df.join(header_ids_df, "line_id", "left_anti")
    line = substring_index("line", "\r", 1)
    return archive_df.select(col("file_name").alias("file"), line.alias("line")).filter(
        "line != ''"
    )


def _read_text(spark: SparkSession, paths: Paths) -> DataFrame:
    path_list = [paths] if isinstance(paths, (str, LakePath)) else paths
    return spark.read.text(sorted({escape_glob(str(path)) for path in path_list}))


def _is_first_line() -> Column:
    """Return a boolean column that flags the first line of each file.

    The CSV reader's ``header`` option is unsuitable because it ignores blank lines, and a window
    would shuffle every line. A task reads its files sequentially, so a first line can be detected
    where the file changes. Only a hash of the file path is sent to the Python UDF, never the text.
    """
    first_split_hash = expr(
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), 0)"
    )
    return arrow_udf(_starts_of_runs, "boolean").asNondeterministic()(first_split_hash)


def _starts_of_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each non-zero value that differs from the previous value."""
    previous = 0
    for batch in batches:
        values = np.insert(batch.to_numpy(), 0, previous)
        yield pa.array((values[1:] != values[:-1]) & (values[1:] != 0))
        previous = values[-1]
