"""Expressions for splitting delimited lines and casting their fields.

These are SQL strings rather than Columns because they are also used in catalog view definitions.
They never fail on malformed input: a field that cannot be cast to its type becomes null.
"""

from __future__ import annotations

import re

from reelyard.functions.quoting import quote_literal

# Formats that text tables accept for nulls, numbers and timestamps.
NULL_MARKER = r"\N"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
)


def split_fields_sql(line: str, separator: str) -> str:
    """Build SQL that splits a line into an array of fields at every separator, even inside quotes."""
    return f"split({line}, {quote_literal(re.escape(separator))})"


def split_quoted_fields_sql(line: str, separator: str, count: int) -> str:
    """Build SQL that parses a line into unquoted fields, or null unless it has exactly ``count`` well-formed fields.

    A well-formed field either has no separators or double quotes, or is fully enclosed in double quotes
    with embedded quotes doubled. Lines without quotes, the common case, skip the quote-aware regex.
    """
    escaped_sep = re.escape(separator)
    field_pattern = f'(?:"((?:[^"]++|"")*+)"|([^{escaped_sep}"]*+))'
    line_pattern = quote_literal(
        "^" + escaped_sep.join([field_pattern] * count) + r"\z"
    )
    unquoted_fields = ", ".join(
        f"""replace(regexp_replace({line}, {line_pattern}, '${2 * index + 1}${2 * index + 2}'), '""', '"')"""
        for index in range(count)
    )
    separator_bytes = f"octet_length({line}) - octet_length(replace({line}, {quote_literal(separator)}))"
    return f"""CASE
        WHEN contains({line}, '"') THEN IF({line} RLIKE {line_pattern}, array({unquoted_fields}), NULL)
        WHEN {separator_bytes} = {(count - 1) * len(separator.encode())} THEN {split_fields_sql(line, separator)}
    END"""


def cast_field_sql(field: str, type_name: str) -> str:
    """Build SQL that casts a string field to its declared type.

    Integers drop the fractional part (``4.5`` becomes 4), ``varchar(n)`` truncates to ``n`` characters, and
    timestamps truncate to microseconds. Whitespace is not trimmed, so a padded number becomes null.
    """
    type_name = type_name.lower()
    if type_name in ("int", "bigint"):
        integer_part = f"try_cast(substring_index({field}, '.', 1) AS {type_name})"
        return (
            f"IF({field} RLIKE {quote_literal(NUMBER_PATTERN)}, {integer_part}, NULL)"
        )
    if type_name == "double":
        number = f"try_cast({field} AS double)"
        in_range = f"(octet_length({field}) < 300 OR abs({number}) < double('inf'))"
        return f"IF({field} RLIKE {quote_literal(NUMBER_PATTERN)} AND {in_range}, {number}, NULL)"
    if type_name == "timestamp_ntz":
        return f"IF({field} RLIKE {quote_literal(TIMESTAMP_PATTERN)}, try_cast({field} AS timestamp_ntz), NULL)"
    if type_name == "string":
        return f"nullif({field}, {quote_literal(NULL_MARKER)})"
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", type_name):
        return f"substring({cast_field_sql(field, 'string')}, 1, {varchar_match[1]})"
    raise ValueError(f"text tables have no type {type_name!r}")
