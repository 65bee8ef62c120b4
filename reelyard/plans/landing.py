"""Land data in the lake's raw folders from a line archive or a typed table."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    when,
    xxhash64,
)

from reelyard.functions.fields import NULL_MARKER
from reelyard.functions.text import format_decimal
from reelyard.functions.times import format_timestamp, epoch_seconds
from reelyard.lake import Lake, check_file_name
from reelyard.operators.skew import join_skewed
from reelyard.paths import LakePath
from reelyard.session import run_in_parallel, materialize, settings
from reelyard.sinks.exports import validate_no_input_overlap
from reelyard.sinks.joining import write_ordered_files
from reelyard.sources.layouts import RATINGS_ALT_FOLDER, RATINGS_FOLDER

PART_BYTES = 256 << 20
_PART_MARKER = "~part"

_RATING_HEADERS = {
    RATINGS_FOLDER: "user_id,movie_id,rating,rated_epoch\n",
    RATINGS_ALT_FOLDER: "user_id,movie_id,rating,rated_at\n",
}
# Each task keeps one writer open per rating folder. At this limit, Spark would fall back to sorting rows by folder.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def unpack_archive(
    lake: Lake, archive: DataFrame, folder: str, part_bytes: int = PART_BYTES
) -> LakePath:
    """Unpack the files of a line archive into a folder, alongside any existing files.

    To limit each task to roughly ``part_bytes``, the lines of a larger file are distributed across
    ``NAME``, ``NAME~part1`` and so on. ``NAME`` starts with the original first line and each extra
    part starts with an empty line, so splitting does not change the rows of a table over the folder,
    whether or not it skips headers. Each part appears atomically, so streams can safely watch the folder.
    """
    target = lake.path(folder)
    with lake.staging() as staging:
        staged_files = write_ordered_files(
            _split_into_parts(archive, part_bytes),
            staging,
            "file_name",
            ["line_id"],
            col("line"),
        )
        moves = [
            (staged_path, target / check_file_name(name))
            for name, staged_path in staged_files.items()
        ]
        target.make_folder()
        run_in_parallel(
            lake.spark,
            lambda batch: [lake.swap_in(*move) for move in batch],
            list(batched(moves, 100)),
        )
    return target


def original_file_name(path: Column | str) -> Column:
    """Strip the part suffix from an unpacked file's name or path to recover the original."""
    return regexp_replace(path, rf"{_PART_MARKER}[0-9]+\z", "")


def _split_into_parts(archive: DataFrame, part_bytes: int) -> DataFrame:
    name = col("file_name")
    num_parts = ceil(F.sum(octet_length("line") + 1) / part_bytes).alias("parts")
    file_stats = materialize(
        archive.groupBy(name).agg(F.min("line_id").alias("first_id"), num_parts)
    )
    part = when(col("line_id") == col("first_id"), 0).otherwise(
        pmod(xxhash64("line_id"), "parts")
    )
    lines = join_skewed(archive, file_stats, "file_name").select(
        name, part.alias("part"), "line_id", "line"
    )
    extra_parts = file_stats.select(
        name, explode(sequence(lit(0), col("parts") - 1)).alias("part")
    ).filter("part > 0")
    # Always suffix a name that already contains the part marker, so stripping the suffix restores the original.
    omit_suffix = (col("part") == 0) & ~name.contains(_PART_MARKER)
    part_name = when(omit_suffix, name).otherwise(
        concat(name, lit(_PART_MARKER), "part")
    )
    return (
        lines.union(extra_parts.select("*", lit(None), lit("")))
        .withColumn("file_name", part_name)
        .drop("part")
    )


def land_ratings(lake: Lake, ratings: DataFrame) -> None:
    """Overwrite both rating folders with the rows of a typed rating table.

    Each file is a CSV with a header. ``ratings`` stores the time as epoch seconds and
    ``ratings-alt`` as a formatted timestamp. Both are written in a single pass, and neither
    folder changes until both are fully staged.
    """
    for folder in _RATING_HEADERS:
        validate_no_input_overlap(ratings, lake.path(folder))
    with lake.staging() as staging:
        with settings(lake.spark, _CONCURRENT_WRITERS_CONF):
            _format_rating_lines(ratings).write.partitionBy("folder").text(
                str(staging / "parts")
            )
        staged_folders = {
            folder: staging / f"parts/folder={folder}" for folder in _RATING_HEADERS
        }
        for folder, header in _RATING_HEADERS.items():
            _finalize_csv_folder(lake, staged_folders[folder], header)
        for folder in _RATING_HEADERS:
            lake.swap_in(staged_folders[folder], lake.path(folder))


def _format_rating_lines(ratings: DataFrame) -> DataFrame:
    """Return ``(folder, line)`` per rating and rating folder, prepending the header to each file's first line.

    The CSV writer would give both folders the same header. No field needs quoting, as all are numbers or timestamps.
    """

    def format_field(value: Column) -> Column:
        return coalesce(value.cast("string"), lit(NULL_MARKER))

    shared_columns = col("user_id"), col("movie_id"), format_decimal(col("rating"))
    fields = ratings.select(
        concat_ws(",", *map(format_field, shared_columns)).alias("in_both"),
        format_field(epoch_seconds(col("rated_at"))).alias(RATINGS_FOLDER),
        format_field(format_timestamp(col("rated_at"))).alias(RATINGS_ALT_FOLDER),
    ).unpivot("in_both", list(_RATING_HEADERS), "folder", "time")

    # The lower 33 bits of the ID are the row index within the partition, and rows alternate between the folders.
    line_no = floor(monotonically_increasing_id() % 2**33 / len(_RATING_HEADERS))
    max_records = int(
        ratings.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile")
    )
    is_first_line = (line_no % max_records if max_records > 0 else line_no) == 0
    headers = create_map(
        *(lit(text) for pair in _RATING_HEADERS.items() for text in pair)
    )
    header = when(is_first_line, headers[col("folder")]).otherwise("")
    return fields.select(
        "folder", concat(header, "in_both", lit(","), "time").alias("line")
    )


def _finalize_csv_folder(lake: Lake, folder: LakePath, header: str) -> None:
    """Rename a partition's text files to ``.csv``, add a header-only file if it has none, and write ``_SUCCESS``."""
    moves = [
        (part, folder / f"{part.name.removesuffix('.txt')}.csv")
        for part in folder.glob("*.txt")
    ]
    run_in_parallel(
        lake.spark,
        lambda batch: [part.move_to(target) for part, target in batch],
        list(batched(moves, 100)),
    )
    if not moves:
        (folder / "part-00000.csv").write_text(header)
    (folder / "_SUCCESS").write_text("")
