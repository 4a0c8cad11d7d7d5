"""Skew-tolerant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from kerbstone.session import apply_defaults, checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to an aggregate with one row per join key.

    No broadcast is forced. AQE broadcasts ``lookup_df`` if it turns out to be small, and otherwise
    splits the skewed partitions of ``fact_df``. Skew join optimization requires both sides to come
    directly from a shuffle, which an aggregate on the join key does not; hence the rebalance hint.
    """
    apply_defaults(fact_df.sparkSession)
    return fact_df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Compute a summary now, and have it broadcast if it is within ``MAX_BROADCAST_BYTES``.

    Spark learns a summary's size only after it has begun to shuffle the facts as well. Where those
    are wide or many, measuring first saves that shuffle; a larger summary is joined as usual.
    """
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.agg(broadcasts_needed()).first()[0] <= 1
        else checkpointed_df
    )


def broadcasts_needed() -> Column:
    """An aggregate: how many broadcasts of ``MAX_BROADCAST_BYTES`` the rows would fill."""
    total_bytes = F.sum(octet_length(to_json(struct("*"))))
    return ceil(zeroifnull(total_bytes) / MAX_BROADCAST_BYTES)
