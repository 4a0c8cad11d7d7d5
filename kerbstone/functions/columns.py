"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    regexp_replace,
    sha2,
    to_json,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    literal_map = create_map(
        *(lit(item) for item in chain.from_iterable(mapping.items()))
    )
    return try_element_at(literal_map, as_column(key))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose condition is true."""
    matches = [when(condition, name) for name, condition in rules.items()]
    return coalesce(*matches, lit(otherwise).cast("string"))


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``value`` without recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    re-parse a document for every condition. It does not push filters through a generator.
    """
    return explode(array(value))


def deterministic_uuid(namespace: str, *parts: ColumnOrName) -> Column:
    """Derive a version 8 UUID from the arguments, so ids are stable across retries and reruns."""
    hash_input = to_json(
        array(lit(namespace), *(as_column(part).cast("string") for part in parts))
    )
    return regexp_replace(
        sha2(hash_input, 256),
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "$1-$2-8$3-8$4-$5",
    )
