"""Helpers for sensor readings: value validation, array indexing and code-to-label mapping."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, posexplode, when

from kerbstone.functions.columns import ColumnOrName, as_column, map_lookup
from kerbstone.model.labels import NO_LAP_TIME


def finite_or_null(reading: ColumnOrName) -> Column:
    """Cast the reading to double, returning null if it is NaN or infinite."""
    value = as_column(reading).cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(value) < math.inf, value)


def positive_or_null(reading: ColumnOrName) -> Column:
    """Cast the reading to double, returning null unless it is finite and positive."""
    value = as_column(reading).cast("double")
    return when((value > 0) & (value < math.inf), value)


def lap_time_or_null(lap_time_ms: ColumnOrName) -> Column:
    """Return the lap time, or null for sentinel values that mean no time has been set yet."""
    lap_time_ms = as_column(lap_time_ms)
    return when(lap_time_ms.between(1, NO_LAP_TIME - 1), lap_time_ms)


def code_to_label(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Map ``code`` to its label; an unmapped code n becomes 'unknown(n)' and null stays null."""
    fallback_label = concat(lit("unknown("), as_column(code).cast("string"), lit(")"))
    return coalesce(map_lookup(code, labels), fallback_label)


def posexplode_names(names: Sequence[str], output_col: str) -> Column:
    """Generate one row per name, with its index in ``place`` and the name in ``output_col``."""
    return posexplode(lit(list(names))).alias("place", output_col)
