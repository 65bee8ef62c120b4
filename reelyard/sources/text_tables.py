"""Register text folders as catalog tables that any Spark session can query by name.

Each table is a typed view over external tables of raw lines, so it copies no data and can be read
without a Hive SerDe or this library. Spark views cannot have hidden columns, so each table
``NAME`` has a lineage view ``_NAME_traced`` with an additional ``_source_file`` column.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from reelyard.functions.text import relative_path_sql
from reelyard.lake import Lake, validate_name
from reelyard.paths import LakePath
from reelyard.sources.delimited import TextLayout

_TABLE_COMMENT_PREFIX = "Reads the text in"

# The separator and quote characters cannot occur within a line, so the CSV reader returns whole lines.
_SKIP_HEADER_OPTIONS = {"header": "true", "sep": "\n", "quote": "\r"}

_ALL_LINES_SQL = (
    "SELECT _metadata.file_path AS file, value AS line FROM {text} WHERE value != ''"
)

# In pure SQL, only the CSV reader can skip a line per file without a shuffle, but it ignores blank lines:
# it drops whitespace-only lines, and if the first line is blank it also skips the next one. The second
# UNION branch restores those lines, at the cost of an extra scan and one shuffled row per file split.
_SKIP_HEADER_SQL = r"""
    SELECT _metadata.file_path AS file, value AS line FROM {body}
    UNION ALL
    SELECT file, missed.line
    FROM (
        SELECT file, start, min(position) AS first_position,
               collect_list(struct(position, line)) FILTER (WHERE blank AND line != '') AS blanks,
               min(struct(position, line)) FILTER (WHERE NOT blank AND start = 0) AS skipped
        FROM (
            SELECT _metadata.file_path AS file, _metadata.file_block_start AS start, value AS line,
                   monotonically_increasing_id() AS position,
                   value < '!' AND value NOT RLIKE r'[^\x00-\x20]' AS blank
            FROM {text}
        )
        GROUP BY file, start
    ) LATERAL VIEW inline(array_append(blanks, skipped)) missed
    WHERE missed.line IS NOT NULL AND (start > 0 OR missed.position > first_position)
"""


def register_text_table(
    lake: Lake, name: str, folder: LakePath, layout: TextLayout
) -> None:
    """Register a text folder as a catalog table.

    An existing table is kept and refreshed to pick up new files.
    """
    table_comment = f"{_TABLE_COMMENT_PREFIX} {folder} as {json.dumps(asdict(layout))}"
    if lake.is_declared(validate_name(name), table_comment):
        lake.refresh(name)
    else:
        _create_text_table(lake, name, folder, layout, table_comment)
    lake.record_table(name, "text", folder=lake.relative(folder), layout=asdict(layout))


def get_lineage_view_name(name: str) -> str:
    """Return the name of the view that adds each row's source file path, relative to the lake root."""
    return f"_{name}_traced"


def source_file_sql(lake: Lake, file_url: str) -> str:
    return f"coalesce({relative_path_sql(file_url, str(lake.root))}, {file_url}) AS _source_file"


def _create_text_table(
    lake: Lake, name: str, folder: LakePath, layout: TextLayout, table_comment: str
) -> None:
    drop_text_table(lake, name)
    text_table, body_table = _get_helper_table_names(name)
    lake.create_table(text_table, "value string", "text", folder)
    if layout.header:
        lake.create_table(
            body_table, "value string", "csv", folder, _SKIP_HEADER_OPTIONS
        )
    template = _SKIP_HEADER_SQL if layout.header else _ALL_LINES_SQL
    lines_sql = template.format(
        text=lake.qualified(text_table), body=lake.qualified(body_table)
    )
    columns = ", ".join(layout.columns_sql())
    rows_sql = f"(SELECT file, {layout.fields_sql()} FROM ({lines_sql})) WHERE fields IS NOT NULL"
    lake.create_view(
        get_lineage_view_name(name),
        f"SELECT {columns}, {source_file_sql(lake, 'file')} FROM {rows_sql}",
    )
    lake.create_view(name, f"SELECT {columns} FROM {rows_sql}", comment=table_comment)


def drop_text_table(lake: Lake, name: str) -> None:
    """Drop a table, its lineage view and any raw-line tables from the catalog without deleting the files."""
    for table in (name, get_lineage_view_name(name), *_get_helper_table_names(name)):
        lake.drop(table)


def _get_helper_table_names(name: str) -> tuple[str, str]:
    return f"_{name}_text", f"_{name}_body"
