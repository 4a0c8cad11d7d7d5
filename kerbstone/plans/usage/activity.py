"""Usage metrics: daily rollups, session concurrency and active drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    timestamp_millis,
    when,
    xxhash64,
)

from kerbstone.functions.text import empty_to_null, null_to_empty
from kerbstone.functions.times import (
    HOUR_MS,
    timestamp_to_utc_date,
    period_index,
    ms_to_utc_date,
)
from kerbstone.model.keys import EVENT_KEY, USER_SESSION_KEY
from kerbstone.operators.joins import lookup_join
from kerbstone.plans.racing.samples import filter_session_events, get_session_attributes
from kerbstone.sources.tables import read_table

# HyperLogLog sketches with 2**14 buckets estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14
TRAILING_DAYS = 7
HOURS_PER_BLOCK = 1024


def get_session_spans(events: DataFrame) -> DataFrame:
    """Return each session's first and last event time as ``first_ms`` and ``last_ms``."""
    return (
        filter_session_events(events)
        .groupBy("session_id")
        .agg(
            F.min("event_time").alias("first_ms"), F.max("event_time").alias("last_ms")
        )
    )


def daily_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, drivers and driving time per day, track and car, with subtotals.

    Subtotal rows have an empty string in the rolled-up columns.
    """
    events = read_table(spark, data_dir, "telemetry_events")
    sessions = (
        get_session_spans(events)
        .join(
            get_session_attributes(events, track="Track", car_model="CarModel"),
            "session_id",
            "left",
        )
        .fillna("unknown", ["track", "car_model"])
        .withColumn("start_date", ms_to_utc_date("first_ms"))
    )
    session_users = filter_session_events(events).select(*USER_SESSION_KEY).distinct()
    group_cols = ["start_date", "track", "car_model"]
    facts = sessions.select(
        *group_cols, expr("last_ms - first_ms AS duration")
    ).unionByName(
        lookup_join(session_users, sessions, "session_id").select(
            *group_cols, "usuario_id"
        ),
        allowMissingColumns=True,
    )
    return (
        facts.groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count("duration").alias("sessions"),
            count_distinct(empty_to_null("usuario_id")).alias("drivers"),
            F.sum("duration").alias("driven_ms"),
        )
        .withColumns(
            {"track": null_to_empty("track"), "car_model": null_to_empty("car_model")}
        )
    )


def _count_carryover_sessions(spans: DataFrame) -> DataFrame:
    """Count, per ``hour``, the sessions that started in an earlier hour and are still open.

    An incorrect clock can make a session span decades. Spans are therefore split into blocks and
    pre-aggregated, so each hour of a long span is exploded once rather than once per session.
    """
    first_hour = period_index("first_ms", HOUR_MS) + 1
    last_hour = period_index("last_ms", HOUR_MS)
    blocks = sequence(
        *(period_index(hour_col, HOURS_PER_BLOCK) for hour_col in ("first", "last"))
    )
    block_start = col("block") * HOURS_PER_BLOCK
    return (
        spans.select(first_hour.alias("first"), last_hour.alias("last"))
        .where("first <= last")
        .withColumn("block", explode(blocks))
        .groupBy(
            greatest("first", block_start).alias("first"),
            least("last", block_start + HOURS_PER_BLOCK - 1).alias("last"),
        )
        .count()
        .select(explode(sequence("first", "last")).alias("hour"), "count")
        .groupBy("hour")
        .agg(F.sum("count").alias("carried"))
    )


def _compute_hourly_concurrency_changes(spans: DataFrame) -> DataFrame:
    """Compute sessions ``started`` per ``hour`` and peak concurrency ``rise`` from its start."""
    boundary_counts = (
        spans.unpivot([], ["first_ms", "last_ms"], "edge", "ms")
        .groupBy("ms")
        .agg(
            count_if(col("edge") == "first_ms").alias("opened"),
            count_if(col("edge") == "last_ms").alias("closed"),
        )
        .withColumn("hour", period_index("ms", HOUR_MS))
    )
    # Hourly partitions are bounded at one row per millisecond. Session end times are inclusive.
    net_change = F.sum(col("opened") - col("closed")).over(
        Window.partitionBy("hour").orderBy("ms")
    )
    return (
        boundary_counts.withColumn("level", net_change + col("closed"))
        .groupBy("hour")
        .agg(F.sum("opened").alias("started"), F.max("level").alias("rise"))
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour, for capacity planning."""
    spans = get_session_spans(read_table(spark, data_dir, "telemetry_events"))
    return (
        _count_carryover_sessions(spans)
        .join(_compute_hourly_concurrency_changes(spans), "hour", "full")
        .fillna(0)
        .select(
            timestamp_millis(col("hour") * HOUR_MS).alias("hour_start"),
            expr("carried + started AS open_sessions"),
            "started",
            expr("carried + rise AS peak"),
        )
    )


def active_driver_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct drivers and events per received date and over the trailing week."""
    sketch_inputs = {
        "drivers": empty_to_null("usuario_id"),
        "events": xxhash64(*EVENT_KEY),
    }
    daily_sketches = (
        read_table(spark, data_dir, "telemetry_events")
        .groupBy(timestamp_to_utc_date("received_at").alias("date"))
        .agg(
            count("*").alias("rows"),
            *(
                hll_sketch_agg(id_col, SKETCH_BITS).alias(name)
                for name, id_col in sketch_inputs.items()
            ),
        )
    )
    # Merge each day's sketches into the trailing windows ending on that day and the next six days.
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(TRAILING_DAYS))))
        )
        .groupBy(date_add("date", "days_later").alias("received_date"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("records"),
            *(
                F.max(when(is_same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_inputs
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_inputs
            ),
        )
        .where(col("records").isNotNull())
    )
