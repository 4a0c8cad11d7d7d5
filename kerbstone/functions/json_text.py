"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` coerces any value into a string field and ignores trailing content after
the first JSON value. Validating the input requires detecting both cases.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    to_json,
    when,
)

from kerbstone.functions.columns import ColumnOrName, first_matching_rule, null_as_false

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
INTEGER_PATTERN = r"-?\d++(?![.eE])"
NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"

# The sentinel key is random so that input data cannot forge it.
_SENTINEL = f"seal_{secrets.token_hex(12)}"


def parse_document(json_str: ColumnOrName, fields: str) -> Column:
    """Parse one JSON object with the DDL ``fields``; pass the result to ``unwrap_document``.

    The input is wrapped in an array with a sentinel as the second element. Any trailing content
    then either causes a parse error or displaces the sentinel.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), json_str, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped,
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, error string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )


def unwrap_document(parsed: Column) -> Column:
    """Return the object from ``parse_document``, or null on malformed JSON or a type mismatch."""
    items = parsed[_SENTINEL]
    return when(parsed["error"].isNull() & get(items, 1)[_SENTINEL], get(items, 0))


def is_text(variant: Column) -> Column:
    """Check whether a ``variant`` field is a JSON string; never null."""
    return null_as_false(schema_of_variant(variant) == "STRING")


def is_optional_string(variant: Column) -> Column:
    """Check whether a ``variant`` field is a JSON string, null or missing."""
    return variant.isNull() | schema_of_variant(variant).isin("STRING", "VOID")


def variant_as_string(variant: Column) -> Column:
    """Return the value of a ``variant`` field if it is a JSON string, otherwise null."""
    return when(is_text(variant), variant.cast("string"))


def to_json_with_field(struct: Column, key: str, json_value: Column) -> Column:
    """Serialize a struct to JSON and append a field whose value is already serialized JSON.

    The struct's last field must not be an object itself.
    """
    json_prefix = btrim(to_json(struct), lit("}"))
    return concat(json_prefix, lit(f',"{key}":'), json_value, lit("}"))


def blank_string_values(json_str: ColumnOrName) -> Column:
    """Replace every JSON string value with an empty string, leaving keys unchanged.

    Parsed as ``map<string, string>``, the result maps each key to the *shape* of its value: '' for
    a string, null for null, and the JSON representation of anything else. Shapes distinguish the
    string "7" from the number 7, and 7 from 7.0.
    """
    return regexp_replace(
        json_str, rf'({STRING_PATTERN}\s*+:)|(?=(")){STRING_PATTERN}', "$1$2$2"
    )


def parse_value_shapes(json_object: ColumnOrName) -> Column:
    """Parse a JSON object into a map from key to value shape; see ``blank_string_values``."""
    return from_json(blank_string_values(json_object), "map<string, string>")


def deduplicate_map_entries(json_map: Column) -> Column:
    """Return the entries of a map parsed from JSON, keeping the last entry for duplicate keys."""
    keys = map_keys(json_map)
    entries = map_entries(json_map)
    deduplicated = F.filter(
        entries,
        lambda entry, i: array_position(reverse(keys), entry["key"]) == size(keys) - i,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def infer_json_type(shape: Column) -> Column:
    """Infer the JSON type of a value shape: null, string, array, object, boolean or number."""
    return first_matching_rule(
        {
            "null": shape.isNull(),
            "string": shape == "",
            "array": shape.startswith("["),
            "object": shape.startswith("{"),
            "boolean": shape.isin("true", "false"),
        },
        otherwise="number",
    )
