"""Driver pace and consistency metrics by session, stint, track and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    regr_slope,
    stddev_samp,
    timestamp_millis,
    when,
)

from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.operators.rows import first_per_key
from kerbstone.operators.timeline import Timeline, preceding_min, row_number
from kerbstone.plans.racing.laps import LAP_KEY, get_clean_laps_with_track, build_laps
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table


def pace_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace and consistency statistics over clean laps per driver and session."""
    events = read_table(spark, data_dir, "telemetry_events")
    clean_laps = checkpoint(
        build_laps(events).where("is_clean").select(*LAP_KEY, "lap_ms")
    )
    # Compute the median by rank so that no task has to hold all laps of a session.
    ranked = Timeline(USER_SESSION_KEY, ["lap_ms", "lap_no"], clean_laps).scan(
        clean_laps, rank=row_number()
    )
    is_median_row = (2 * col("rank") - col("count")).between(0, 2)
    return (
        lookup_join(
            ranked, clean_laps.groupBy(*USER_SESSION_KEY).count(), USER_SESSION_KEY
        )
        .groupBy(*USER_SESSION_KEY)
        .agg(
            count("*").alias("clean_laps"),
            F.min("lap_ms").alias("best_ms"),
            avg("lap_ms").alias("mean_ms"),
            avg(when(is_median_row, col("lap_ms"))).alias("median_ms"),
            stddev_samp("lap_ms").alias("stddev_ms"),
        )
        .withColumn("variation", col("stddev_ms") / col("mean_ms"))
    )


def stint_tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much time a driver loses per lap on one set of tyres.

    The loss is the least-squares slope over the stint's clean laps, uncorrected for fuel or rain.
    """
    stint_laps = build_laps(read_table(spark, data_dir, "telemetry_events")).where(
        "tyre_set IS NOT NULL"
    )
    clean_lap_ms = when(col("is_clean"), col("lap_ms"))
    return stint_laps.groupBy(*USER_SESSION_KEY, "tyre_set").agg(
        F.min("lap_no").alias("first_lap"),
        F.max("lap_no").alias("last_lap"),
        count(clean_lap_ms).alias("clean_laps"),
        avg(clean_lap_ms).alias("mean_ms"),
        regr_slope(clean_lap_ms, "lap_no").alias("loss_ms_per_lap"),
    )


def _sector_time(sector_number: int) -> Column:
    """Return an aggregate expression for the time of a sector, numbered from 1.

    The game reports it during the next sector, whose zero-based index equals ``sector_number``.
    """
    in_next_sector = col("graphics.CurrentSectorIndex") == sector_number
    return F.max(when(in_next_sector, col("graphics.LastSectorTime")))


def sector_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's best sector times per track and their sum, the ideal lap time."""
    events = read_table(spark, data_dir, "telemetry_events")
    return (
        get_clean_laps_with_track(
            events, sector1=_sector_time(1), sector2=_sector_time(2)
        )
        .withColumn(
            "sector3", col("lap_ms").cast("bigint") - col("sector1") - col("sector2")
        )
        .where("sector1 > 0 AND sector2 > 0 AND sector3 > 0")
        .groupBy("usuario_id", "track")
        .agg(
            count("*").alias("laps"),
            F.min("lap_ms").alias("best_lap_ms"),
            *(
                F.min(f"sector{n}").cast("int").alias(f"sector{n}_ms")
                for n in (1, 2, 3)
            ),
        )
        .withColumn("ideal_lap_ms", expr("sector1_ms + sector2_ms + sector3_ms"))
    )


def weather_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lap times by rain level and tyre choice with each track's dry average."""
    events = read_table(spark, data_dir, "telemetry_events")
    on_rain_tyres = bool_or(col("graphics.RainTyres").eqNullSafe(1))
    condition_stats = (
        get_clean_laps_with_track(events, rain_tyres=on_rain_tyres)
        .where(col("rain").isNotNull())
        .groupBy("track", "rain", "rain_tyres")
        .agg(
            count("*").alias("laps"),
            count_distinct("usuario_id").alias("drivers"),
            F.min("lap_ms").alias("best_ms"),
            avg("lap_ms").alias("mean_ms"),
        )
    )
    # Window partitions stay small: after aggregation, a track has at most two rows per rain level.
    track_window = Window.partitionBy("track")
    dry_lap_count = when(col("rain") == 0, col("laps"))
    dry_mean_ms = F.sum(dry_lap_count * col("mean_ms")).over(track_window) / F.sum(
        dry_lap_count
    ).over(track_window)
    return condition_stats.withColumn("dry_ratio", col("mean_ms") / dry_mean_ms)


def track_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the fastest drivers per track and car class by their best clean lap."""
    car_classes = read_table(spark, data_dir, "car_specs").select(
        "car_model", "car_class"
    )
    display_names = read_table(spark, data_dir, "app_users").selectExpr(
        "id AS usuario_id", "display_name"
    )
    laps_with_class = (
        get_clean_laps_with_track(read_table(spark, data_dir, "telemetry_events"))
        .join(broadcast_if_small(car_classes), "car_model", "left")
        .fillna({"car_class": "unknown"})
        .select("track", "car_class", *LAP_KEY, "lap_ms")
    )
    best_laps = first_per_key(
        laps_with_class,
        ["track", "car_class", "usuario_id"],
        ["lap_ms", "session_id", "lap_no"],
    )
    # Spark pushes the row_number limit down into each task, before the shuffle.
    leaderboard_window = Window.partitionBy("track", "car_class").orderBy(
        "lap_ms", "usuario_id"
    )
    return (
        best_laps.withColumn("place", F.row_number().over(leaderboard_window))
        .where(col("place") <= places)
        .withColumn("gap_ms", col("lap_ms") - F.min("lap_ms").over(leaderboard_window))
        .join(display_names, "usuario_id", "left")
        .select(
            "track",
            "car_class",
            "place",
            "usuario_id",
            "display_name",
            "session_id",
            "lap_no",
            "lap_ms",
            "gap_ms",
        )
    )


def personal_best_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the laps in which a driver set a new personal best on a track."""
    clean_laps = get_clean_laps_with_track(
        read_table(spark, data_dir, "telemetry_events")
    )
    attempts = checkpoint(clean_laps.select(*LAP_KEY, "track", "start_time", "lap_ms"))
    timeline = Timeline(
        ["usuario_id", "track"], ["start_time", "session_id", "lap_no"], attempts
    )
    return (
        timeline.scan(
            attempts, attempt=row_number(), best_before=preceding_min("lap_ms")
        )
        .where("best_before IS NULL OR lap_ms < best_before")
        .select(
            *LAP_KEY,
            "track",
            timestamp_millis("start_time").alias("started_at"),
            "attempt",
            "lap_ms",
            (col("best_before") - col("lap_ms")).alias("gain_ms"),
        )
    )
