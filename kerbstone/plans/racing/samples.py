"""Shared helpers for deduplicating, ordering and joining session samples in racing queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, min_by, struct, when

from kerbstone.functions.columns import ColumnOrName
from kerbstone.functions.text import empty_to_null
from kerbstone.model.keys import EVENT_KEY, EVENT_ORDER, SESSION_KEY, USER_SESSION_KEY
from kerbstone.operators.rows import first_per_key
from kerbstone.operators.timeline import Scan, Timeline, as_of_join


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return the events that have a non-empty ``session_id``."""
    return events.where(col("session_id") != "")


def project_payload(payload: str, *fields: ColumnOrName) -> Column:
    """Project a payload struct to the given fields or expressions, preserving null payloads."""
    columns = [
        col(f"{payload}.{field}") if isinstance(field, str) else field
        for field in fields
    ]
    return when(col(payload).isNotNull(), struct(*columns)).alias(payload)


def get_session_samples(
    events: DataFrame, **fields: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate session events, keeping the first delivery of each.

    ``fields`` maps each payload to the fields to select, e.g. ``physics=["Gas"]``. Other fields are
    pruned, so they are neither read nor shuffled.
    """
    payloads = [project_payload(payload, *names) for payload, names in fields.items()]
    projected_events = filter_session_events(events).select(
        *EVENT_KEY, *EVENT_ORDER, *payloads
    )
    return first_per_key(projected_events, EVENT_KEY, ["record_id"])


def build_session_timeline(events: DataFrame) -> Timeline:
    """Build a ``Timeline`` that orders samples within each session."""
    return Timeline(SESSION_KEY, EVENT_ORDER, like=filter_session_events(events))


def join_latest_value(
    samples: DataFrame,
    events: DataFrame,
    payload: str,
    offered: Column,
    name: str,
    keys: Sequence[str] = SESSION_KEY,
    **scans: Scan,
) -> DataFrame:
    """As-of join samples that have ``payload`` to the session's latest ``offered`` value.

    The value is returned in column ``name``. ``events`` is the source DataFrame of ``samples``;
    see ``as_of_join`` for the other arguments.
    """
    join_args = {"wanted": isnotnull(payload), "offered": offered, "name": name}
    return as_of_join(
        samples,
        keys,
        *EVENT_ORDER,
        like=filter_session_events(events),
        **join_args,
        **scans,
    )


def join_graphics_with_physics(samples: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join graphics samples to the session's latest physics sample, in column ``car``."""
    physics_sample = when(isnotnull("physics"), struct(*EVENT_ORDER, "physics.*"))
    return join_latest_value(samples, events, "graphics", physics_sample, "car")


def join_physics_with_lap(
    samples: DataFrame, events: DataFrame, **scans: Scan
) -> DataFrame:
    """Return physics samples with ``lap_no`` from the user's latest graphics sample, or null."""
    lap_no = col("graphics.CompletedLaps")
    return join_latest_value(
        samples, events, "physics", lap_no, "lap_no", USER_SESSION_KEY, **scans
    )


def get_session_attributes(df: DataFrame, **fields: str) -> DataFrame:
    """Return string fields from each session's statics, e.g. ``track="Track"``.

    Missing or empty values are null. If a session has conflicting values, the maximum is used.
    """
    return (
        filter_session_events(df)
        .where(col("statics").isNotNull())
        .groupBy("session_id")
        .agg(
            *(
                F.max(empty_to_null(f"statics.{field}")).alias(name)
                for name, field in fields.items()
            )
        )
    )


def first_sample_value(value: ColumnOrName) -> Column:
    """Return an aggregate expression for ``value`` in the group's earliest sample."""
    return min_by(value, struct(*EVENT_ORDER))


def last_sample_value(value: ColumnOrName) -> Column:
    """Return an aggregate expression for ``value`` in the group's latest sample."""
    return max_by(value, struct(*EVENT_ORDER))
