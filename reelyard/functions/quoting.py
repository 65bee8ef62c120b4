"""Render identifiers, literals and schemas as SQL for statements that cannot be parameterised."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Escape the opening brace to prevent Spark's ${name} variable substitution, which applies even inside quotes.
_ESCAPES = str.maketrans(
    {"\\": r"\\", "'": r"\'", "\n": r"\n", "\r": r"\r", "\t": r"\t", "{": r"\{"}
)


def identifier(name: str) -> str:
    """Quote an identifier with backticks so that reserved words can be used as names."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(value: object) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + str(value).translate(_ESCAPES) + "'"


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a ``CREATE TABLE`` column list with all columns nullable."""
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in schema
    )
