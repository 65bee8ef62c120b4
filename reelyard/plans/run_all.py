"""Orchestrate the build, export and extract flows as a single resumable run."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reelyard.functions.titles import validate_genre_pattern
from reelyard.lake import Lake
from reelyard.operators.genre_ratings import COMEDY, SCI_FI
from reelyard.plans.build import GENRE_TABLE, build
from reelyard.plans.export import EXPORT_TABLE, export
from reelyard.plans.extract import ExtractSpec, write_extracts
from reelyard.plans.source_tables import MOVIES_TABLE, RATINGS_TABLE
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sources.layouts import SOURCE_FOLDERS

STEPS = ("build", "export", "extract")

Outputs = list[tuple[str, DataFrame]]


@dataclass(frozen=True)
class AllFlows:
    """Configuration for a full run. The two lakes share a root but use different databases."""

    build_lake: Lake
    extract_lake: Lake
    genre: str = SCI_FI
    table: str = GENRE_TABLE
    extract: ExtractSpec = ExtractSpec(COMEDY, "comedy")

    def check(self) -> None:
        """Validate that inputs exist and names are safe and distinct before anything is written."""
        validate_genre_pattern(self.genre)
        if validate_output_table_name(self.table).lower() == EXPORT_TABLE:
            raise ValueError(f"the table name {self.table!r} belongs to the export")
        if self.extract.file(self.extract_lake).parent.name in (
            EXPORT_TABLE,
            self.table,
        ):
            raise ValueError("the extract would write into a folder of the export flow")
        if self.build_lake.database.lower() == self.extract_lake.database.lower():
            raise ValueError(
                "build and extract declare their source tables differently and need two databases"
            )
        for folder in SOURCE_FOLDERS:
            self.build_lake.require_folder(folder)

    def run(self, stop_after: str = STEPS[-1]) -> DataFrame:
        """Run the flows in order through ``stop_after`` and return ``(output_name, row_count)`` rows.

        A failing flow raises, so later flows do not start. Every flow is idempotent, so rerun to
        resume: the existing genre table is kept and the remaining work is completed.
        """
        steps = (self._build, self._export, self._extract)[
            : STEPS.index(stop_after) + 1
        ]
        self.check()
        row_counts = [
            df.agg(lit(name).alias("output_name"), count("*").alias("row_count"))
            for step in steps
            for name, df in step()
        ]
        return reduce(DataFrame.union, row_counts)

    def _build(self) -> Outputs:
        genre_table = build(self.build_lake, self.genre, self.table)
        return [
            *_get_source_outputs("build", self.build_lake),
            (self.table, genre_table),
        ]

    def _export(self) -> Outputs:
        result = export(self.build_lake, self.table)
        return [(EXPORT_TABLE, result.table), ("published", result.published)]

    def _extract(self) -> Outputs:
        tables = write_extracts(self.extract_lake, [self.extract])
        return [*_get_source_outputs("extract", self.extract_lake), *tables.items()]


def _get_source_outputs(flow: str, lake: Lake) -> Outputs:
    return [
        (f"{flow}_{name}", lake.table(name)) for name in (MOVIES_TABLE, RATINGS_TABLE)
    ]
