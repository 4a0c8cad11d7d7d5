"""Linear regression of tyre pressure on temperature, used to detect low-pressure sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    try_divide,
    var_pop,
    when,
)

from kerbstone.functions.readings import posexplode_names, positive_or_null
from kerbstone.model.labels import WHEELS
from kerbstone.operators.joins import lookup_join
from kerbstone.plans.racing.car_state import get_tyre_samples, get_wheel_value
from kerbstone.plans.racing.samples import get_session_attributes
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

REGRESSION_KEY = ("car_model", "wheel")


def _compute_session_moments(samples: DataFrame) -> DataFrame:
    """Compute the sufficient statistics for a least-squares fit per session and wheel."""
    return (
        samples.where(isnotnull("physics"))
        .select("session_id", "physics", posexplode_names(WHEELS, "wheel"))
        .select(
            "session_id",
            "wheel",
            positive_or_null(get_wheel_value("TyreCoreTemp")).alias("temp"),
            positive_or_null(get_wheel_value("WheelPressure")).alias("pressure"),
        )
        .dropna()
        .groupBy("session_id", "wheel")
        .agg(
            count("*").alias("readings"),
            avg("temp").alias("mean_temp"),
            avg("pressure").alias("mean_pressure"),
            var_pop("temp").alias("variance"),
            covar_pop("temp", "pressure").alias("covariance"),
            F.min("temp").alias("coldest"),
            F.max("temp").alias("hottest"),
        )
    )


def _fit_regression_lines(session_moments: DataFrame) -> DataFrame:
    """Fit one line per car and wheel by combining within- and between-session (co)variance."""
    pooled_means = session_moments.groupBy(*REGRESSION_KEY).agg(
        expr("sum(readings * mean_temp) / sum(readings) AS centre_temp"),
        expr("sum(readings * mean_pressure) / sum(readings) AS centre_pressure"),
    )
    weight = col("readings")
    temp_deviation = expr("mean_temp - centre_temp")
    covariance = col("covariance") + temp_deviation * expr(
        "mean_pressure - centre_pressure"
    )
    variance = col("variance") + temp_deviation * temp_deviation
    slope = try_divide(F.sum(weight * covariance), F.sum(weight * variance))
    return (
        lookup_join(session_moments, pooled_means, REGRESSION_KEY)
        .groupBy(*REGRESSION_KEY, "centre_temp", "centre_pressure")
        .agg(when(F.min("coldest") < F.max("hottest"), slope).alias("slope"))
        .selectExpr(
            *REGRESSION_KEY,
            "slope",
            "centre_pressure - slope * centre_temp AS intercept",
        )
    )


def tyre_pressure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress pressure on temperature per car and wheel, and score each session against the fit.

    A ``pressure_ratio`` well below 1 on one wheel suggests a slow puncture.
    """
    samples = get_tyre_samples(read_table(spark, data_dir, "telemetry_events"))
    cars = get_session_attributes(samples, car_model="CarModel").dropna()
    session_moments = checkpoint(
        _compute_session_moments(samples).join(cars, "session_id")
    )
    return (
        lookup_join(
            session_moments, _fit_regression_lines(session_moments), REGRESSION_KEY
        )
        .withColumn("expected_pressure", expr("intercept + slope * mean_temp"))
        .select(
            "session_id",
            "wheel",
            "car_model",
            "readings",
            "slope",
            "intercept",
            "mean_pressure",
            "expected_pressure",
            try_divide("mean_pressure", "expected_pressure").alias("pressure_ratio"),
        )
    )
