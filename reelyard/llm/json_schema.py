"""Validate JSON values against a JSON Schema using built-in column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    exists,
    flatten,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_variant_get,
    when,
)

Schema = Mapping[str, Any]

# Patterns that identify each JSON type by the first character of its canonical serialisation.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
    "integer": "^[-0-9]",
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return an array of a variant's ``schema`` violations, such as ``$.limit: above maximum``; empty if it is valid.

    A missing value (SQL null) has no violations. Unsupported schema keywords raise ``ValueError``.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    direct_violations = [
        when(is_violated, f"{path}{message}")
        for is_violated, message in _iter_checks(value, schema)
    ]
    violations = [array_compact(array(*direct_violations).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(_object_fields(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        items = try_variant_get(value, "$", "array<variant>")
        item_violations = flatten(
            transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
        )
        violations.append(coalesce(array_distinct(item_violations), array()))
    return concat(*violations)


def _object_fields(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _iter_checks(value: Column, schema: Schema) -> Iterator[tuple[Column, str]]:
    json_text = to_json(value)
    number = when(
        json_text.rlike(_TYPE_PATTERNS["number"]), try_variant_get(value, "$", "double")
    )
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        matches_type = json_text.rlike(
            "|".join(_TYPE_PATTERNS[name] for name in type_names)
        )
        if "number" not in type_names:
            matches_type &= number.isNull() | (number % 1 == 0)
        yield ~matches_type, f": not {' or '.join(type_names)}"
    if "enum" in schema:
        allowed_values = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield value.isNotNull() & ~json_text.isin(
            allowed_values
        ), ": not an allowed value"
    if "minimum" in schema:
        yield number < schema["minimum"], ": below minimum"
    if "maximum" in schema:
        yield number > schema["maximum"], ": above maximum"
    if "pattern" in schema:
        matches_pattern = try_variant_get(value, "$", "string").rlike(schema["pattern"])
        yield json_text.startswith('"') & ~matches_pattern, ": does not match pattern"
    for name in schema.get("required", ()):
        yield ~map_contains_key(_object_fields(value), name), f".{name}: missing"
    if not schema.get("additionalProperties", True):
        allowed_keys = list(schema.get("properties", ()))
        yield exists(
            map_keys(_object_fields(value)), lambda name: ~name.isin(allowed_keys)
        ), ": unexpected property"
