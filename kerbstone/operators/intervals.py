"""Operators for integer sets represented as closed intervals [``first``, ``last``]."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
    try_add,
)

from kerbstone.functions.columns import quoted


def collapse_to_intervals(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's ``value_col`` values into the minimal set of intervals.

    Values are first packed into 64-bit bitmaps on the map side, so only the bitmaps and their runs
    of set bits are shuffled and sorted, rather than one row per value.
    """
    bitmaps = df.groupBy(*keys, col(value_col).bitwiseAND(-64).alias("base")).agg(
        expr(f"bit_or(shiftleft(1L, int({quoted(value_col)} & 63))) AS bits")
    )
    starts = _decode_bitmap("bits & ~shiftleft(bits, 1)").alias("first")
    ends = _decode_bitmap("bits & ~shiftrightunsigned(bits, 1)").alias("last")
    return merge_intervals(
        bitmaps.select(*keys, inline(arrays_zip(starts, ends))), keys
    )


def _decode_bitmap(bitmap_sql: str) -> Column:
    """Return an array of ``base`` plus the index of each bit set in ``bitmap_sql``."""
    set_bits_sql = f"filter(sequence(0, 63), place -> getbit({bitmap_sql}, place) = 1)"
    return expr(f"transform({set_bits_sql}, place -> base + place)")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals within each key.

    A single task sorts all rows of a key, so if keys can be large, include a range bucket of the
    values in ``keys``.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_gap = col("first") > try_add(previous_max_end, lit(1))
    return (
        intervals.select(*keys, "first", "last", has_gap.alias("is_apart"))
        .withColumn("run", count_if("is_apart").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )


def explode_intervals(
    intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Invert ``collapse_to_intervals``; intervals with ``first > last`` produce no rows."""
    exploded_value = explode(sequence("first", "last")).alias(value_col)
    return intervals.where("first <= last").select(*keys, exploded_value)
