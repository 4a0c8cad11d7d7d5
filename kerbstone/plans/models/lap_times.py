"""Lap time prediction from features available at the start of the lap."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from kerbstone.functions.readings import lap_time_or_null, positive_or_null
from kerbstone.functions.times import SECOND_MS, period_index
from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.operators.timeline import as_of_join
from kerbstone.plans.racing.laps import LAP_KEY, build_laps
from kerbstone.plans.racing.samples import (
    first_sample_value,
    last_sample_value,
    filter_session_events,
    get_session_attributes,
)
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table

log = logging.getLogger(__name__)

# Session ids are hashes, so ids below this threshold form a random 25% holdout set.
HOLDOUT_HASH_THRESHOLD = "4"

# A mean effect is fitted for each feature in this order, on the residuals of the previous ones.
CATEGORICAL_FEATURES = ("weather", "car_model", "usuario_id")
NUMERIC_FEATURES = ("fuel", "tyre_age", "form")

# Values above these limits are sensor faults and must not skew the fit.
MAX_FUEL_LITRES = 200.0
MAX_TYRE_AGE = 100

# A previous lap with a larger absolute log residual is an outlier caused by a stop or a spin.
MAX_FORM = 0.04


def _get_fuel_readings(events: DataFrame) -> DataFrame:
    """Return the last valid fuel reading per session and second."""
    return (
        filter_session_events(events)
        .withColumn("litres", positive_or_null("physics.Fuel"))
        .where(col("litres") <= MAX_FUEL_LITRES)
        .groupBy("session_id", period_index("event_time", SECOND_MS))
        .agg(
            F.max("event_time").alias("start_time"),
            last_sample_value("litres").alias("litres"),
        )
        .select("session_id", "start_time", "litres")
    )


def build_lap_start_features(events: DataFrame) -> DataFrame:
    """Return clean laps on a known track, with features as of each lap's start time."""
    weather = concat_ws("/", "graphics.RainIntensity", "graphics.RainTyres")
    laps = build_laps(
        events,
        weather=first_sample_value(weather),
        tyres=first_sample_value("graphics.CurrentTyreSet"),
        previous_ms=first_sample_value(lap_time_or_null("graphics.ILastTime")),
    )
    laps_and_fuel = checkpoint(union_by_name([laps, _get_fuel_readings(events)]))
    is_lap = isnotnull("lap_no")
    litres = col("litres")
    laps_with_start_fuel = as_of_join(
        laps_and_fuel,
        ["session_id"],
        "start_time",
        "lap_no",
        wanted=is_lap,
        offered=litres,
        name="fuel",
    )
    stints = laps_and_fuel.where(is_lap).groupBy(*USER_SESSION_KEY, "tyres")
    stint_starts = stints.agg(
        F.min(struct("start_time", "lap_no"))["lap_no"].alias("fitted_on")
    )
    previous_laps = laps_and_fuel.where(is_lap).selectExpr(
        *USER_SESSION_KEY,
        "try_add(lap_no, 1) AS lap_no",
        "struct(start_time, weather) AS before",
    )
    session_attributes = get_session_attributes(
        events, track="Track", car_model="CarModel"
    )
    clean_laps = lookup_join(
        laps_with_start_fuel.where("is_clean"),
        stint_starts,
        [*USER_SESSION_KEY, "tyres"],
    )
    return (
        lookup_join(clean_laps, session_attributes, "session_id")
        .where(isnotnull("track"))
        .join(previous_laps, list(LAP_KEY), "left")
        .selectExpr(
            *LAP_KEY,
            "lap_ms",
            "track",
            "car_model",
            "weather",
            "fuel",
            f"least(greatest(bigint(lap_no) - fitted_on, 0), {MAX_TYRE_AGE}) AS tyre_age",
            "previous_ms",
            "if(before.start_time <= start_time, before.weather, weather) AS previous_weather",
        )
    )


def predict_lap_times(lap_features: DataFrame, is_train: Column) -> DataFrame:
    """Fit on the ``is_train`` rows and add ``baseline_ms`` and ``predicted_ms`` to all rows.

    ``lap_features`` is the output of ``build_lap_start_features``. The baseline is the track's mean
    lap time. In log space, the model adds the effects of ``CATEGORICAL_FEATURES`` and a linear
    regression on ``NUMERIC_FEATURES``, where ``form`` is the previous lap's residual against its
    expected time.
    """
    df = checkpoint(lap_features)
    global_mean_ms, mean_fuel = (
        df.where(is_train).agg(avg("lap_ms"), avg("fuel")).first()
    )
    if global_mean_ms is None:
        null_double = lit(None).cast("double")
        return df.withColumns({"baseline_ms": null_double, "predicted_ms": null_double})

    track_baselines = (
        df.where(is_train).groupBy("track").agg(avg("lap_ms").alias("baseline_ms"))
    )
    df = (
        lookup_join(df, track_baselines, "track")
        .fillna({"baseline_ms": global_mean_ms, "fuel": mean_fuel or 0})
        .withColumn("expected", F.log("baseline_ms"))
    )
    residual = F.log("lap_ms") - col("expected")
    effects = {}
    for feature in CATEGORICAL_FEATURES:
        smoothed_effect = (F.sum(residual) / (count("*") + 1)).alias(
            f"{feature}_effect"
        )
        effects[feature] = checkpoint(
            df.where(is_train).groupBy(feature).agg(smoothed_effect)
        )
        df = lookup_join(df, effects[feature], feature).fillna({f"{feature}_effect": 0})
        df = df.withColumn("expected", col("expected") + col(f"{feature}_effect"))

    previous_weather_effects = effects["weather"].toDF(
        "previous_weather", "previous_effect"
    )
    form = expr(
        "ln(previous_ms) - (expected - weather_effect + coalesce(previous_effect, 0))"
    )
    df = checkpoint(
        lookup_join(df, previous_weather_effects, "previous_weather")
        .withColumn("form", when(F.abs(form) <= MAX_FORM, form).otherwise(0.0))
        .withColumn("features", array_to_vector(array(*NUMERIC_FEATURES)))
    )
    train_df = df.where(is_train).withColumn("label", residual)
    model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
    clipped_prediction = least(greatest("prediction", lit(-1.0)), lit(1.0))
    # Round to whole milliseconds to hide floating-point differences from task summation order.
    predicted_ms = greatest(
        F.round(exp(col("expected") + clipped_prediction)), lit(1.0)
    )
    return model.transform(df).withColumn("predicted_ms", predicted_ms)


def lap_time_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict lap times for holdout sessions, and store and log the mean absolute errors."""
    is_holdout = col("session_id") < HOLDOUT_HASH_THRESHOLD
    lap_features = build_lap_start_features(
        read_table(spark, data_dir, "telemetry_events")
    )
    predictions = predict_lap_times(lap_features, ~is_holdout).where(is_holdout)
    error_metrics = predictions.selectExpr(
        "count(*) AS laps",
        "avg(abs(baseline_ms - lap_ms)) AS baseline_error_ms",
        "avg(abs(predicted_ms - lap_ms)) AS model_error_ms",
    )
    report_store = SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/models")
    log.info(
        "held-out laps: %s",
        report_store.replace("lap_time_errors", error_metrics).first().asDict(),
    )
    return predictions.select(*LAP_KEY, "lap_ms", "baseline_ms", "predicted_ms")
