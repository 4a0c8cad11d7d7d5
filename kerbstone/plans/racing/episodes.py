"""Episode detection within sessions: braking zones, pit stops, flags, penalties and crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from kerbstone.functions.readings import finite_or_null, positive_or_null
from kerbstone.model.keys import EVENT_ORDER
from kerbstone.model.labels import DAMAGE_ZONES
from kerbstone.operators.timeline import (
    Timeline,
    last_non_null,
    next_row,
    previous_non_null,
    row_number,
)
from kerbstone.plans.racing.samples import (
    first_sample_value,
    last_sample_value,
    filter_session_events,
    get_session_samples,
    build_session_timeline,
    join_latest_value,
)
from kerbstone.sources.tables import read_table


def braking_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every braking zone with its duration, peak brake input, and entry and minimum speed."""
    events = read_table(spark, data_dir, "telemetry_events")
    brake_samples = (
        get_session_samples(events, physics=["Brake", "SpeedKmh"])
        .where(col("physics").isNotNull())
        .select(
            "session_id",
            *EVENT_ORDER,
            positive_or_null("physics.Brake").alias("brake"),
            finite_or_null("physics.SpeedKmh").alias("speed"),
        )
    )
    is_braking = col("brake").isNotNull()
    speed_order_key = when(col("speed").isNotNull(), struct(*EVENT_ORDER))
    # All rows in a zone share the same preceding non-braking row, so its id is the group key.
    zone_id = previous_non_null(when(~is_braking, col("record_id")))
    return (
        build_session_timeline(events)
        .scan(brake_samples, zone=zone_id, after=next_row("event_time"))
        .where(is_braking)
        .groupBy("session_id", "zone")
        .agg(
            first_sample_value("record_id").alias("first_record_id"),
            F.min("event_time").alias("start_time"),
            (last_sample_value("after.event_time") - F.min("event_time")).alias(
                "duration_ms"
            ),
            count("*").alias("samples"),
            F.max("brake").alias("peak_brake"),
            min_by("speed", speed_order_key).alias("entry_speed"),
            F.min("speed").alias("min_speed"),
        )
        .selectExpr("first_record_id", "* EXCEPT (first_record_id, zone)")
    )


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pit-lane visits with the time in the lane, the time stopped and any tyre change.

    Starting a session in the pit lane does not count as a visit.
    """
    events = read_table(spark, data_dir, "telemetry_events")
    fields = ["IsInPitLane", "IsInPit", "CompletedLaps", "CurrentTyreSet"]
    pit_states = (
        get_session_samples(events, graphics=fields)
        .select("session_id", *EVENT_ORDER, "graphics.*")
        .where(col("IsInPitLane").isNotNull())
    )
    in_pit_lane = col("IsInPitLane") == 1
    last_on_track = previous_non_null(
        when(~in_pit_lane, struct("record_id", "CurrentTyreSet"))
    )
    stopped_ms = when(col("IsInPit") == 1, col("after.event_time") - col("event_time"))
    tyres_changed = col("after.CurrentTyreSet") != col("before.CurrentTyreSet")
    return (
        build_session_timeline(events)
        .scan(
            pit_states,
            before=last_on_track,
            after=next_row("event_time", "CurrentTyreSet"),
        )
        .where(in_pit_lane & col("before").isNotNull())
        .groupBy("session_id", col("before.record_id").alias("visit"))
        .agg(
            first_sample_value("record_id").alias("first_record_id"),
            F.min("event_time").alias("entry_time"),
            first_sample_value("CompletedLaps").alias("lap_no"),
            (last_sample_value("after.event_time") - F.min("event_time")).alias(
                "lane_ms"
            ),
            coalesce(F.sum(stopped_ms), lit(0)).alias("stopped_ms"),
            last_sample_value(tyres_changed).alias("tyres_changed"),
        )
        .selectExpr("first_record_id", "* EXCEPT (first_record_id, visit)")
    )


def _unpivot_flags_and_penalties(df: DataFrame) -> DataFrame:
    id_columns = [
        "session_id",
        *EVENT_ORDER,
        col("graphics.CompletedLaps").alias("lap_no"),
    ]
    value_columns = [
        col("graphics.Flag").alias("flag"),
        col("graphics.Penalty").alias("penalty"),
    ]
    return df.unpivot(id_columns, value_columns, "kind", "code").where(
        col("code").isNotNull()
    )


def flag_penalty_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse sampled flag and penalty states into episodes with start and end times."""
    events = read_table(spark, data_dir, "telemetry_events")
    samples = get_session_samples(events, graphics=["Flag", "Penalty", "CompletedLaps"])
    timeline = Timeline(
        ["session_id", "kind"],
        EVENT_ORDER,
        like=_unpivot_flags_and_penalties(filter_session_events(events)),
    )
    code = col("code")
    is_start = ~code.eqNullSafe(col("code_before"))
    is_end = ~code.eqNullSafe(col("after.code"))
    # Keep only the first and last row of each episode; the second scan pairs them.
    boundaries = timeline.scan(
        _unpivot_flags_and_penalties(samples),
        row_no=row_number(),
        code_before=previous_non_null(code),
        after=next_row("event_time", "code"),
    ).where((code != 0) & (is_start | is_end))
    episode_start = when(is_start, struct(*EVENT_ORDER, "lap_no", "row_no"))
    return (
        timeline.scan(timeline.settle(boundaries), opening=last_non_null(episode_start))
        .where(is_end)
        .selectExpr(
            "opening.record_id AS first_record_id",
            "kind",
            "session_id",
            "code",
            "opening.event_time AS start_time",
            "after.event_time AS end_time",
            "opening.lap_no",
            "row_no - opening.row_no + 1 AS samples",
        )
    )


def damage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect crashes from increases in car damage, with their lap number and track position."""
    events = read_table(spark, data_dir, "telemetry_events")
    damage_columns = [
        finite_or_null(get("physics.CarDamage", index)).alias(zone)
        for index, zone in enumerate(DAMAGE_ZONES)
    ]
    samples = get_session_samples(
        events,
        physics=damage_columns,
        graphics=["CompletedLaps", "NormalizedCarPosition"],
    )
    previous_damage = {
        f"{zone}_before": previous_non_null(f"physics.{zone}") for zone in DAMAGE_ZONES
    }
    damage_deltas = {
        zone: col(f"physics.{zone}") - col(f"{zone}_before") for zone in DAMAGE_ZONES
    }
    with_position = join_latest_value(
        samples, events, "physics", col("graphics"), "spot", **previous_damage
    )
    incidents = with_position.where(greatest(*damage_deltas.values()) > 0)
    zone_structs = [
        struct(
            lit(zone).alias("zone"),
            col(f"physics.{zone}").alias("damage"),
            damage_deltas[zone].alias("increase"),
        )
        for zone in DAMAGE_ZONES
    ]
    return (
        incidents.select("*", inline(array(*zone_structs)))
        .where(col("increase") > 0)
        .selectExpr(
            "record_id",
            "zone",
            "session_id",
            "event_time",
            "damage",
            "increase",
            "spot.CompletedLaps AS lap_no",
            "spot.NormalizedCarPosition AS track_position",
        )
    )
