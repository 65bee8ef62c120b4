"""The ``movies`` and ``ratings`` source tables that a flow registers over the lake's raw folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelyard.lake import Lake
from reelyard.sources import layouts
from reelyard.sources.delimited import TextLayout, read_delimited
from reelyard.sources.text_tables import register_text_table

MOVIES_TABLE = "movies"
RATINGS_TABLE = "ratings"


@dataclass(frozen=True)
class SourceTables:
    """Definitions of the two source tables. Each set of definitions needs its own database."""

    movies: TextLayout
    ratings: TextLayout
    ratings_folder: str

    def register(self, lake: Lake) -> None:
        """Create the database and tables if they do not exist. Fail fast if a source folder is missing."""
        movies_folder = lake.require_folder(layouts.MOVIES_FOLDER)
        ratings_folder = lake.require_folder(self.ratings_folder)
        register_text_table(lake, MOVIES_TABLE, movies_folder, self.movies)
        register_text_table(lake, RATINGS_TABLE, ratings_folder, self.ratings)

    def read(self, lake: Lake) -> tuple[DataFrame, DataFrame]:
        """Read the registered movies and ratings tables."""
        return (
            _rows(lake, MOVIES_TABLE, layouts.MOVIES_FOLDER, self.movies),
            _rows(lake, RATINGS_TABLE, self.ratings_folder, self.ratings),
        )


def _rows(lake: Lake, table: str, folder: str, layout: TextLayout) -> DataFrame:
    """Read a source table. Files with headers are read directly, as a header-skipping table scans them twice."""
    return (
        read_delimited(lake.spark, lake.path(folder), layout)
        if layout.header
        else lake.table(table)
    )


BUILD_SOURCES = SourceTables(layouts.MOVIES, layouts.RATINGS, layouts.RATINGS_FOLDER)
EXTRACT_SOURCES = SourceTables(
    layouts.MOVIES_HEADERLESS, layouts.RATINGS_ALT, layouts.RATINGS_ALT_FOLDER
)
VARCHAR_SOURCES = SourceTables(
    layouts.MOVIES_VARCHAR, layouts.RATINGS_ALT, layouts.RATINGS_ALT_FOLDER
)
