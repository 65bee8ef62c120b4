"""Extract pipeline: write a genre's average ratings to a single sorted TSV file and register it as a table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from reelyard.functions.titles import validate_genre_pattern, in_genre
from reelyard.lake import Lake, check_file_name
from reelyard.operators.genre_ratings import (
    genre_columns,
    genre_sort_order,
    title_totals,
)
from reelyard.paths import LakePath
from reelyard.plans.source_tables import EXTRACT_SOURCES
from reelyard.sinks.exports import validate_output_table_name, resolve_output_path
from reelyard.sinks.formats import TAB_TEXT
from reelyard.sinks.joining import write_ordered_files
from reelyard.sources import layouts
from reelyard.sources.text_tables import register_text_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractSpec:
    """An extract's genre pattern and table name, which is also its file name prefix.

    The output directory defaults to the genre. Set ``folder`` if the pattern is not a valid directory name.
    """

    genre: str
    table: str
    folder: str | None = None

    def file(self, lake: Lake) -> LakePath:
        """Return the output path ``GENRE/TABLE-films.tsv``. Raises if the spec is invalid or the path is disallowed."""
        folder = check_file_name(self.folder or self.genre)
        validate_genre_pattern(self.genre)
        return resolve_output_path(
            lake, f"{folder}/{validate_output_table_name(self.table)}-films.tsv"
        )


def extract(
    lake: Lake,
    genre: str,
    table: str,
    keep_year: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Write one genre's extract and return its table. See ``write_extracts``."""
    return write_extracts(lake, [ExtractSpec(genre, table, folder)], keep_year)[table]


def write_extracts(
    lake: Lake, specs: Sequence[ExtractSpec], keep_year: bool = False
) -> dict[str, DataFrame]:
    """Write all extracts in a single pass over the raw data and return their tables by name.

    Each file is sorted newest first and has no header; a genre with no matches produces an
    empty file. Rerunning overwrites the files and keeps the table definitions. No file is replaced
    until all new files are complete.
    """
    target_paths = {spec.table: spec.file(lake) for spec in specs}
    _validate_unique_outputs(specs, list(target_paths.values()))
    EXTRACT_SOURCES.register(lake)
    if not specs:
        return {}

    movies, ratings = EXTRACT_SOURCES.read(lake)
    match_exprs = [
        when(in_genre(col("genres"), spec.genre), spec.table) for spec in specs
    ]
    matched_movies = movies.withColumn("extract", explode(array(*match_exprs))).filter(
        "extract IS NOT NULL"
    )
    avg_ratings = title_totals(matched_movies, ratings, by=["extract"]).select(
        "extract", *genre_columns(keep_year)
    )
    line_expr = TAB_TEXT.line(avg_ratings.drop("extract").schema.fields)
    with lake.staging() as staging_dir:
        staged_files = write_ordered_files(
            avg_ratings, staging_dir, "extract", genre_sort_order(), line_expr
        )
        for table, target_path in target_paths.items():
            if table not in staged_files:
                staged_files[table] = staging_dir / target_path.name
                staged_files[table].write_text("")
            lake.swap_in(staged_files[table], target_path)
    for table, target_path in target_paths.items():
        register_text_table(lake, table, target_path.parent, layouts.EXTRACT)
    return {table: lake.table(table) for table in target_paths}


def _validate_unique_outputs(
    specs: Sequence[ExtractSpec], files: Sequence[LakePath]
) -> None:
    """Check that each extract has a unique table name and a dedicated directory, since its table reads all of it."""
    table_names = {spec.table.lower() for spec in specs}
    folders = {str(file.parent) for file in files}
    if min(len(table_names), len(folders)) < len(specs):
        raise ValueError("two extracts share a table name or a folder")
    for file in files:
        unexpected_files = [
            path.name for path in file.parent.glob("[^._]*") if path.name != file.name
        ]
        if unexpected_files:
            raise ValueError(
                f"{file.parent} already holds other data, such as {unexpected_files[0]}"
            )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate ``(table_name, genre)`` requests, adding ``refusal``: the rejection reason, or null if valid.

    Requests are external input, so they are validated more strictly than ``ExtractSpec``.
    """
    name, genre = col("table_name"), col("genre")
    validation_error = (
        when(
            name.isNull() | ~name.rlike(r"^[a-z][a-z0-9_]*\z"),
            "the table name is not a lower-case identifier",
        )
        .when(name.isin(*layouts.SOURCE_FOLDERS), "the table name belongs to a source")
        .when(genre.isNull(), "no genre is given")
        .when(
            ~genre.rlike(r"^[A-Za-z-]++(\|[A-Za-z-]++)*+\z"),
            "the genre is not a list of words",
        )
        .when(genre.isin(*layouts.SOURCE_FOLDERS), "the genre names a source folder")
    )
    accepted_name = F.min(when(validation_error.isNull(), name)).over(
        Window.partitionBy("genre")
    )
    duplicate_error = when(
        name != accepted_name,
        concat(lit("the genre is already extracted as "), accepted_name),
    )
    return requests.select(
        name, genre, coalesce(validation_error, duplicate_error).alias("refusal")
    )


def extract_requests(
    lake: Lake, requests: DataFrame, requests_per_pass: int = 500
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Process extract requests and return the output tables and the rejection reasons, both keyed by table name.

    Each request adds a branch to the query plan, so requests are processed in batches to bound its size.
    """
    tables, rejections = {}, {}
    for batch in batched(
        validate_requests(requests).toLocalIterator(), requests_per_pass
    ):
        rejections |= {row.table_name: row.refusal for row in batch if row.refusal}
        tables |= write_extracts(
            lake,
            [
                ExtractSpec(row.genre, row.table_name)
                for row in batch
                if not row.refusal
            ],
        )
    for name, reason in rejections.items():
        log.warning("refused the extract %r: %s", name, reason)
    return tables, rejections
