"""Epoch-aligned tumbling event-time windows, keyed by topic, user and session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_set, lit, sort_array, try_add

from kerbstone.functions.text import empty_to_null
from kerbstone.functions.times import WINDOW_MS, extract_date_parts, floor_ms
from kerbstone.model.keys import STREAM_KEY

WINDOW_KEY = (*STREAM_KEY, "start_ms", "end_ms")
CALENDAR_COLUMNS = ("year", "month", "day", "hour")
CALENDAR_DDL = ", ".join(f"{name} bigint" for name in CALENDAR_COLUMNS)
PARTITION_COLUMNS = ("usuario_id", "session_id", *CALENDAR_COLUMNS)

# Default partition values for events with a null or empty user or session id.
FALLBACK_IDS = {"usuario_id": "unknown", "session_id": "no_session"}


def with_fallback_ids(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            name: coalesce(empty_to_null(name), lit(default))
            for name, default in FALLBACK_IDS.items()
        }
    )


def assign_windows(events: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Return ``events`` with the columns in ``WINDOW_KEY`` and ``PARTITION_COLUMNS``.

    Calendar columns are derived from the window's start, so a window never spans two partitions.
    """
    start = floor_ms("event_time", window_ms)
    bounds = {"start_ms": start, "end_ms": try_add(start, lit(window_ms))}
    return (
        with_fallback_ids(events)
        .withColumns(bounds)
        .withColumns(extract_date_parts("start_ms"))
    )


def schema_versions() -> Column:
    """Aggregate a group's distinct schema versions into an array, in ascending order."""
    return sort_array(collect_set("schema_version")).alias("schema_versions")
