"""Per-session aggregation state that lets the gold tables refresh without rereading old events.

A session's *state* is one row of metrics per lap, plus a row with a null lap that holds its track.
All metrics are minima, maxima or unions, so new events can be merged into any lap. Events cannot be
retracted, though, so a session is fully recomputed if silver has superseded one of its events or if
it has no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    collect_set,
    flatten,
    isnotnull,
    isnull,
    struct,
)

from kerbstone.functions.text import empty_to_null
from kerbstone.model.pages import GRAPHICS, STATIC, PageKind
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.lake.daily_merge import SilverEvents
from kerbstone.plans.racing.laps import (
    aggregate_lap_metrics,
    merge_lap_metrics,
    derive_lap_times,
)
from kerbstone.session import checkpoint

STATE_DDL = (
    "session_id string, track string, usuario_id string, lap_no int, shown_ms int, "
    "start_time bigint, is_valid boolean, used_pit_lane boolean, stayed_on_track boolean, "
    "tyre_set int, rain int, days array<date>"
)
_LAP_FIELDS = "CompletedLaps ILastTime IsValidLap IsInPitLane CurrentTyreSet RainIntensity".split()


def find_changed_sessions(silver: SilverEvents, since_commit: int) -> DataFrame:
    """Return the sessions with graphics or static events inserted after ``since_commit``."""
    session_ids = union_by_name(
        silver.inserted(k, since_commit).select("session_id")
        for k in (GRAPHICS, STATIC)
    )
    return session_ids.where("session_id <> ''").distinct()


def update_lap_states(
    states: DataFrame, sessions: DataFrame, silver: SilverEvents, since_commit: int
) -> DataFrame:
    """Return the current states of ``sessions``, given their ``states`` as of a silver commit."""
    valid_states = checkpoint(
        states.join(silver.revised(since_commit), "session_id", "left_anti")
    )
    session_rows = valid_states.where(isnull("lap_no")).select("session_id", "track")
    recompute_locations = silver.files.locate(
        sessions.join(session_rows, "session_id", "left_anti")
    )
    has_ids = "usuario_id <> '' AND event_id <> ''"
    duplicates = checkpoint(
        silver.repeats((GRAPHICS, STATIC), recompute_locations).where(has_ids)
    )

    def read_events(kind: PageKind) -> DataFrame:
        new_events = lookup_join(
            silver.inserted(kind, since_commit), session_rows, "session_id", "left_semi"
        )
        return union_by_name(
            [new_events, silver.table(kind, recompute_locations, duplicates)]
        ).where(has_ids)

    graphics = read_events(GRAPHICS).withColumn("graphics", struct(*_LAP_FIELDS))
    new_metrics = aggregate_lap_metrics(graphics, days=collect_set("load_day"))
    days = array_distinct(flatten(collect_list("days")))
    laps = merge_lap_metrics(
        union_by_name([valid_states.where(isnotnull("lap_no")), new_metrics]), days=days
    )
    new_tracks = read_events(STATIC).select(
        "session_id", empty_to_null("Track").alias("track")
    )
    tracks = union_by_name([sessions, session_rows, new_tracks]).groupBy("session_id")
    return union_by_name([laps, tracks.agg(F.max("track").alias("track"))])


def extract_laps(states: DataFrame) -> DataFrame:
    """Return the laps in ``states``, with their ``track`` and the load ``days`` of their events."""
    tracks = states.where(isnull("lap_no")).select("session_id", "track")
    laps = states.where(isnotnull("lap_no")).drop("track")
    return lookup_join(derive_lap_times(laps), tracks, "session_id")
