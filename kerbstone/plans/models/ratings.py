"""Driver pace ratings, normalised for track and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, expr, lit, log

from kerbstone.operators.joins import lookup_join
from kerbstone.plans.racing.laps import get_clean_laps_with_track
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

CONDITION_COLUMNS = ("track", "rain")


def driver_pace_ratings(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Compute each driver's ``pace_factor``, where 0.98 means 2% faster than average.

    Log lap time is modelled as a baseline per condition (track and rain) plus a driver effect,
    fitted by alternating least squares. A pseudo-count of one average lap per driver prevents
    extreme ratings for drivers with few laps. Iterations run on sums pre-aggregated by driver and
    condition rather than on individual laps.
    """
    condition_totals = checkpoint(
        get_clean_laps_with_track(read_table(spark, data_dir, "telemetry_events"))
        .fillna({"rain": 0})
        .groupBy("usuario_id", *CONDITION_COLUMNS)
        .agg(count("*").alias("n"), F.sum(log("lap_ms")).alias("total"))
    )
    baseline = expr("sum(total - n * effect) / sum(n) AS level")
    # Window partitions stay small: one row per condition, regardless of the driver's lap count.
    driver_window = Window.partitionBy("usuario_id")
    driver_effect = F.sum(expr("total - n * level")).over(driver_window) / (
        F.sum("n").over(driver_window) + 1
    )

    fitted = condition_totals.withColumn("effect", lit(0.0))
    for _ in range(iterations):
        baselines = checkpoint(fitted.groupBy(*CONDITION_COLUMNS).agg(baseline))
        fitted = lookup_join(condition_totals, baselines, CONDITION_COLUMNS).withColumn(
            "effect", driver_effect
        )
    return fitted.groupBy("usuario_id").agg(
        F.sum("n").alias("laps"), exp(F.max("effect")).alias("pace_factor")
    )
