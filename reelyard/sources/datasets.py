"""Schemas and readers for the Parquet datasets in a data directory, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelyard.paths import GLOB_CHARACTERS, escape_glob

MOVIE_SCHEMA = "movie_id bigint, title string, genres string"
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
MESSAGE_SCHEMA = "update_id bigint, sent_at timestamp_ntz"
LINE_ARCHIVE_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "movies": MOVIE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "movie_tags": "user_id bigint, movie_id bigint, tag_text string, tagged_at timestamp_ntz",
    "movie_updates": f"{MESSAGE_SCHEMA}, {MOVIE_SCHEMA}, removed boolean",
    "rating_updates": f"{MESSAGE_SCHEMA}, {RATING_SCHEMA}",
    "genre_requests": "table_name string, genre string",
    "movie_lines": LINE_ARCHIVE_SCHEMA,
    "rating_lines": LINE_ARCHIVE_SCHEMA,
    "rating_alt_lines": LINE_ARCHIVE_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset stored as either a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple datasets and return them in the order of ``names``."""
    return [load(spark, data_dir, name) for name in names]


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a dataset as a stream, starting with existing files and then picking up new ones."""
    if GLOB_CHARACTERS.search(data_dir):
        raise ValueError(
            f"cannot stream from a folder with a wildcard character in its path: {data_dir!r}"
        )
    # The path may be a single file, which a file stream source accepts only as a glob pattern.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(pattern)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, even one with an old modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
