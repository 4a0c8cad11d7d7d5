"""Clustering of sessions into driving styles based on pedal and steering inputs."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, when

from kerbstone.functions.columns import map_lookup
from kerbstone.functions.readings import finite_or_null, positive_or_null
from kerbstone.plans.racing.samples import get_session_samples
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.sinks import SnapshotStore
from kerbstone.sources.tables import read_table

log = logging.getLogger(__name__)

FEATURES = ("mean_gas", "mean_brake", "mean_steer")
MIN_SAMPLES = 20
SESSIONS_PER_TASK = 100_000


def build_style_features(events: DataFrame) -> DataFrame:
    """Compute mean pedal and steering inputs for sessions with enough samples while moving."""
    samples = get_session_samples(
        events, physics=["Gas", "Brake", "SteerAngle", "SpeedKmh"]
    )
    inputs = (
        finite_or_null("physics.Gas"),
        finite_or_null("physics.Brake"),
        F.abs(finite_or_null("physics.SteerAngle")),
    )
    return (
        samples.where(positive_or_null("physics.SpeedKmh").isNotNull())
        .select(
            "session_id", *(value.alias(name) for name, value in zip(FEATURES, inputs))
        )
        .dropna()
        .groupBy("session_id")
        .agg(count("*").alias("samples"), *(avg(name).alias(name) for name in FEATURES))
        .where(col("samples") >= MIN_SAMPLES)
        .drop("samples")
    )


def assign_styles(sessions: DataFrame, styles: int) -> DataFrame:
    """Add ``style`` using k-means on standardised features, numbered by ascending mean throttle."""
    sessions = checkpoint(sessions)
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
    ]
    session_count, *stddevs = sessions.agg(count("*"), *stddev_exprs).first()
    scaled_features = [
        col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled_features:
        return sessions.withColumn("style", lit(0))

    # Seeded initialisation depends on row order, so partition and sort deterministically.
    features_df = checkpoint(
        sessions.repartition(session_count // SESSIONS_PER_TASK + 2, "session_id")
        .sortWithinPartitions("session_id")
        .withColumn("features", array_to_vector(array(*scaled_features)))
    )
    model = KMeans(k=styles, seed=0, initSteps=5, maxIter=100, tol=1e-3).fit(
        features_df
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    sorted_clusters = sorted(range(len(centroids)), key=centroids.__getitem__)
    style = map_lookup(
        "prediction", {cluster: style for style, cluster in enumerate(sorted_clusters)}
    )
    return model.transform(features_df).select(*sessions.columns, style.alias("style"))


def compute_style_centroids(session_styles: DataFrame) -> DataFrame:
    """Compute the session count and feature means for each style."""
    means = (avg(name).alias(name) for name in FEATURES)
    return session_styles.groupBy("style").agg(count("*").alias("sessions"), *means)


def driving_style_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None, styles: int = 3
) -> DataFrame:
    """Assign each session a driving style, and store and log each cluster's centroid and size."""
    session_styles = assign_styles(
        build_style_features(read_table(spark, data_dir, "telemetry_events")), styles
    )
    report_store = SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/models")
    for centroid in sorted(
        report_store.replace(
            "style_centres", compute_style_centroids(session_styles)
        ).take(styles)
    ):
        log.info("driving style %s", centroid.asDict())
    return session_styles
