"""Export file formats. Each can write a folder, read it back and register a table over it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from reelyard.functions.fields import NULL_MARKER
from reelyard.functions.quoting import schema_to_ddl, identifier
from reelyard.functions.text import escape_for_tabs, format_decimal
from reelyard.lake import Lake
from reelyard.paths import LakePath
from reelyard.sources.delimited import TextLayout, read_delimited
from reelyard.sources.text_tables import (
    register_text_table,
    source_file_sql,
    get_lineage_view_name,
)


@dataclass(frozen=True)
class SparkFormat:
    """A file format defined by a Spark data source and its read and write options."""

    source: str
    extension: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    joinable: bool = False

    def write(self, df: DataFrame, folder: LakePath, rows_per_file: int = 0) -> None:
        writer = df.write.format(self.source).options(
            maxRecordsPerFile=rows_per_file, **self.write_options
        )
        writer.save(str(folder))

    def read(
        self, spark: SparkSession, path: LakePath, schema: StructType
    ) -> DataFrame:
        return (
            spark.read.format(self.source)
            .schema(schema)
            .options(**self.read_options)
            .load(str(path))
        )

    def register(
        self, lake: Lake, name: str, folder: LakePath, schema: StructType
    ) -> None:
        schema_ddl = schema_to_ddl(schema)
        source_file_expr = source_file_sql(lake, "_metadata.file_path")
        lake.create_table(name, schema_ddl, self.source, folder, self.read_options)
        if "_source_file" not in schema.names:
            lake.create_view(
                get_lineage_view_name(name),
                f"SELECT *, {source_file_expr} FROM {lake.qualified(name)}",
            )
        lake.record_table(
            name,
            "files",
            folder=lake.relative(folder),
            columns=schema_ddl,
            file_format=asdict(self),
        )


@dataclass(frozen=True)
class DelimitedFormat:
    """Delimited text with no header or quoting, which Spark's CSV writer cannot produce exactly."""

    separator: str
    null_text: str
    protect: Callable[[Column], Column]
    compression: str
    extension: str
    joinable: bool = True

    def line(self, columns: Sequence[StructField]) -> Column:
        """Return an expression that serializes a row as one delimited line."""
        return concat_ws(
            self.separator,
            *(coalesce(self._text(c), lit(self.null_text)) for c in columns),
        )

    def _text(self, column: StructField) -> Column:
        value = col(identifier(column.name))
        if isinstance(column.dataType, StringType):
            return self.protect(value)
        return (
            format_decimal(value)
            if isinstance(column.dataType, DoubleType)
            else value.cast("string")
        )

    def _layout(self, schema: StructType) -> TextLayout:
        return TextLayout(
            {column.name: column.dataType.simpleString() for column in schema},
            self.separator,
        )

    def write(self, df: DataFrame, folder: LakePath, rows_per_file: int = 0) -> None:
        writer = df.select(self.line(df.schema.fields)).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.text(str(folder), compression=self.compression)

    def read(
        self, spark: SparkSession, path: LakePath, schema: StructType
    ) -> DataFrame:
        return read_delimited(spark, path, self._layout(schema))

    def register(
        self, lake: Lake, name: str, folder: LakePath, schema: StructType
    ) -> None:
        register_text_table(lake, name, folder, self._layout(schema))


FileFormat = SparkFormat | DelimitedFormat


def _validate_csv_field(text: Column) -> Column:
    message = concat(
        lit(
            "comma text cannot hold a comma or line break; export as JSON or CSV instead: "
        ),
        text,
    )
    return when(text.rlike(r"[,\r\n]"), raise_error(message)).otherwise(text)


_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n", **_TIMESTAMP_OPTIONS}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true"}

# Gzipped comma-separated text. Null is \N, and a value containing a comma or line break fails the write.
COMMA_TEXT = DelimitedFormat(",", NULL_MARKER, _validate_csv_field, "gzip", "csv.gz")

# Tab-separated text. Null is an empty field, and backslashes, tabs and line breaks are escaped.
TAB_TEXT = DelimitedFormat("\t", "", escape_for_tabs, "none", "tsv")

# Gzipped JSON Lines. Null fields are written explicitly.
JSON_LINES = SparkFormat(
    "json",
    "json.gz",
    {"compression": "gzip", "ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
    _TIMESTAMP_OPTIONS,
    joinable=True,
)

# Lossless gzipped CSV: null is an empty field and an empty string is "". The reader distinguishes
# them only if nullValue is a string that never occurs in the data.
QUOTED_CSV = SparkFormat(
    "csv",
    "csv.gz",
    {**_CSV_WRITE_OPTIONS, "compression": "gzip"},
    {**_CSV_READ_OPTIONS, "nullValue": uuid.uuid4().hex},
)

# CSV for saved query results. All values are quoted, and empty fields are read back as null.
RESULT_CSV = SparkFormat(
    "csv", "csv", {**_CSV_WRITE_OPTIONS, "quoteAll": "true"}, _CSV_READ_OPTIONS
)

PARQUET = SparkFormat("parquet", "parquet")
