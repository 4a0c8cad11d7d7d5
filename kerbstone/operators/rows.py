"""Helpers for deduplicating by key, unioning DataFrames and safely collecting small results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import first, max_by, min_by, struct, xxhash64


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus ``aggregates`` over all of its rows.

    Uses an aggregation rather than a ranking window, so partial aggregation reduces a hot key to
    one row per task before the shuffle.
    """
    return _pick_per_key(df, keys, order_by, min_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``; see ``first_per_key``."""
    return _pick_per_key(df, keys, order_by, max_by, aggregates)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    select_fn: Callable[[Column, Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    # This is a sort-based aggregate. A leading hash resolves most comparisons in one step, whereas
    # long ids with a common prefix would be compared byte by byte.
    return (
        df.groupBy(xxhash64(*keys), *keys)
        .agg(
            select_fn(struct(*value_cols), struct(*order_by)).alias("_row"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_row.*", *aggregates)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a table with few input splits across all cores before expensive per-row work.

    A table with at least one split per core, which includes any large table, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small metadata DataFrame, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


class VerificationError(RuntimeError):
    """Raised when a job's written output fails verification."""


def require_empty(violations: DataFrame, description: str) -> None:
    """Raise ``VerificationError`` with a count and an example if there are any ``violations``."""
    count, example = violations.agg(F.count("*"), first(struct("*"))).first()
    if count:
        raise VerificationError(
            f"{count} rows {description}, such as {example.asDict()}"
        )
