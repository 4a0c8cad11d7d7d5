"""Enrich raw pages with their session and identity using a broadcast range join.

Session and identity change a few times per hour, while pages arrive hundreds of times per second.
The attributed headers are therefore aggregated into *spans*: consecutive pages of one run and hour
with the same session and identity. Broadcasting the spans avoids shuffling the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    struct,
    unix_seconds,
    zeroifnull,
)

from kerbstone.operators.joins import broadcasts_needed, lookup_join
from kerbstone.plans.capture.sessions import CAPTURE_ORDER, filter_valid_pages
from kerbstone.session import checkpoint, run_concurrently

# Caps the range join's fan-out: each page is compared with every span of its run and hour.
MAX_SPANS_PER_HOUR = 512

_SECONDS_PER_HOUR = 3600
_RUN_HOUR_KEY = ["run_id", "hour"]
_ATTRIBUTES = ["session_id", "identity"]


def build_page_spans(pages: DataFrame) -> DataFrame:
    """Aggregate attributed pages into spans bounded by their ``first`` and ``last`` sort keys."""
    sort_key = struct(*CAPTURE_ORDER)
    # An identity can recur within a session; grouping by `since` keeps its periods separate.
    return (
        pages.withColumn("hour", _hour())
        .groupBy(*_RUN_HOUR_KEY, *_ATTRIBUTES, "since")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .drop("since")
    )


def with_attributes(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the valid ``captures`` with their ``session_id`` and ``identity`` from ``pages``.

    Falls back to a join on ``capture_id`` if there are too many spans to broadcast or search, e.g.
    when a faulty counter resets on every other page. Both strategies return the same rows.
    """
    valid_pages = filter_valid_pages(captures)
    spans = checkpoint(build_page_spans(pages))
    if not _can_broadcast_spans(spans):
        return lookup_join(
            valid_pages, pages.select("capture_id", *_ATTRIBUTES), "capture_id", "inner"
        )
    return (
        valid_pages.withColumn("hour", _hour())
        .join(broadcast(spans), _RUN_HOUR_KEY)
        .where(struct(*CAPTURE_ORDER).between(col("first"), col("last")))
        .select(*valid_pages.columns, *_ATTRIBUTES)
    )


def _hour() -> Column:
    return floor(unix_seconds("captured_at") / _SECONDS_PER_HOUR)


def _can_broadcast_spans(spans: DataFrame) -> bool:
    size_df = spans.agg(broadcasts_needed())
    fanout_df = spans.groupBy(*_RUN_HOUR_KEY).count().agg(zeroifnull(F.max("count")))
    (num_broadcasts,), (max_fanout,) = run_concurrently(
        spans.sparkSession, [size_df.first, fanout_df.first]
    )
    return num_broadcasts <= 1 and max_fanout <= MAX_SPANS_PER_HOUR
