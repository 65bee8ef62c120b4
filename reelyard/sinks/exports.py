"""Export data as a folder of part files, a single named file or a saved query result."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame

from reelyard.lake import Lake, validate_name
from reelyard.paths import LakePath
from reelyard.sinks.formats import RESULT_CSV, FileFormat
from reelyard.sinks.joining import write_single_file
from reelyard.sources.layouts import SOURCE_FOLDERS
from reelyard.sources.text_tables import drop_text_table


def resolve_output_path(lake: Lake, relative_path: str) -> LakePath:
    """A path that an output may take: below the lake root, and in no source or database folder."""
    path = lake.path(relative_path)
    top_folder = relative_path.partition("/")[0]
    if top_folder in SOURCE_FOLDERS or top_folder.endswith(".db"):
        raise ValueError(f"output {relative_path!r} overlaps an input of the lake")
    return path


def validate_output_table_name(name: str) -> str:
    """Return ``name``, raising an error if it is invalid or belongs to a source table."""
    if validate_name(name).lower() in SOURCE_FOLDERS:
        raise ValueError(f"table name {name!r} belongs to a source table")
    return name


def validate_no_input_overlap(df: DataFrame, target: LakePath) -> None:
    """Raise ``ValueError`` if writing to ``target`` would overwrite an input file of ``df``."""
    for url in map(urlsplit, df.inputFiles()):
        authority = f"//{url.netloc}" if url.netloc else ""
        if target.holds(f"{url.scheme}:{authority}{unquote(url.path)}"):
            raise ValueError(f"output {target} overlaps an input of the job")


def export_table(
    lake: Lake,
    df: DataFrame,
    name: str,
    file_format: FileFormat,
    folder: str | None = None,
    rows_per_file: int = 0,
) -> DataFrame:
    """Write ``df`` to ``folder`` (default: ``name``) and return the table registered over it.

    Any previous export folder is replaced entirely, including unrelated files, but only after the
    new write completes. ``rows_per_file`` limits the number of rows in each file.
    """
    validate_output_table_name(name)
    target = resolve_output_path(lake, name if folder is None else folder)
    validate_no_input_overlap(df, target)
    with lake.staging() as staging:
        file_format.write(df, staging / "parts", rows_per_file)
        lake.swap_in(staging / "parts", target)
    drop_text_table(lake, name)
    file_format.register(lake, name, target, df.schema)
    return lake.table(name)


def publish_file(
    lake: Lake, df: DataFrame, relative_path: str, file_format: FileFormat
) -> LakePath:
    """Write ``df`` to a single file at ``relative_path``, preserving row order.

    An existing file is replaced only after the new write completes. Empty input produces an empty file.
    """
    if not file_format.joinable:
        raise ValueError(
            f"{file_format.extension} parts cannot be joined into one file"
        )
    target = resolve_output_path(lake, relative_path)
    validate_no_input_overlap(df, target)
    with lake.staging() as staging:
        lake.swap_in(write_single_file(df, staging, file_format), target)
    return target


def save_result(
    lake: Lake, statement: str, results_folder: str
) -> tuple[LakePath, DataFrame]:
    """Run a SQL statement and save its result as quoted CSV in a new subfolder of ``results_folder``.

    Returns the subfolder and a DataFrame read back from it.
    """
    target = resolve_output_path(lake, results_folder) / uuid.uuid4().hex
    result = lake.spark.sql(statement)
    with lake.staging() as staging:
        RESULT_CSV.write(result, staging / "parts")
        (staging / "parts").move_to(target)
    return target, RESULT_CSV.read(lake.spark, target, result.schema)
