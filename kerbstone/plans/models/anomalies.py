"""Multivariate anomaly detection on telemetry channels.

The baseline is the mean and covariance of the channels per car and track, and each sample is scored
by its Mahalanobis distance. This catches readings that are plausible in isolation but inconsistent
with the other channels, such as a hot tyre at a cold tyre's pressure. Every physics sample is
scored on its available channels, against the global baseline if its session's car is unknown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    get,
    isnotnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from kerbstone.model.keys import EVENT_ORDER
from kerbstone.model.labels import WHEELS
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.operators.timeline import previous_non_null
from kerbstone.plans.racing.samples import (
    first_sample_value,
    get_session_samples,
    get_session_attributes,
    build_session_timeline,
)
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table

CAR_CHANNELS = ("SpeedKmh", "RPM", "Gas", "Brake", "WaterTemp")
WHEEL_CHANNELS = (
    "TyreCoreTemp",
    "WheelPressure",
    "BrakeTemp",
    "WheelSlip",
    "SuspensionTravel",
    "WheelAngularSpeed",
)
CHANNELS = (
    *CAR_CHANNELS,
    *(f"{name}_{wheel}" for name in WHEEL_CHANNELS for wheel in WHEELS),
)
PEER_GROUP_KEY = ("car_model", "track")
NO_PEER_GROUP = ""

# Reported instead of a channel name for the all-zero pages sent by the game's menus.
BLANK_PAGE = "blank_page"

# Each covariance is shrunk towards the pooled covariance, which is weighted as this many samples.
# Otherwise a single faulty session could become the baseline for a rarely driven car.
POOLED_SAMPLES = 5000

# Scores are z-scores, independent of the number of channels. Normal samples exceed these thresholds
# with probability 1e-3 and 1e-6. An anomaly interval lasts while scores exceed SUSPECT_SCORE and is
# reported if one exceeds ALARM_SCORE, as non-finite readings and blank pages always do.
SUSPECT_SCORE = 3.09
ALARM_SCORE = 4.75
INVALID_READING_SCORE = 1000.0

# Ridge regularisation: a channel's minimum variance, and the minimum share of its variance that is
# treated as independent of the other channels.
VARIANCE_FLOOR = 1e-4
RELATIVE_VARIANCE_FLOOR = 1e-3

READINGS_PER_TASK = 50_000


def extract_channel_readings(events: DataFrame) -> DataFrame:
    """Return each physics sample with a ``reading`` array of ``CHANNELS`` and its ``peers`` key."""
    samples = get_session_samples(
        events, physics=[*CAR_CHANNELS, *WHEEL_CHANNELS], statics=["CarModel", "Track"]
    )
    values = [col(f"physics.{name}") for name in CAR_CHANNELS] + [
        get(f"physics.{name}", wheel_idx)
        for name in WHEEL_CHANNELS
        for wheel_idx in range(len(WHEELS))
    ]
    reading = array(*(value.cast("double") for value in values)).alias("reading")
    readings = samples.where(isnotnull("physics")).select(
        "session_id", *EVENT_ORDER, reading
    )
    session_attributes = get_session_attributes(
        samples, car_model="CarModel", track="Track"
    ).dropna()
    peer_groups = session_attributes.withColumn(
        "peers", to_json(array(*PEER_GROUP_KEY))
    )
    return lookup_join(readings, peer_groups, "session_id").fillna(
        {"peers": NO_PEER_GROUP}
    )


@dataclass(frozen=True)
class BaselineModel:
    """Moments per peer group and ``overall``, plus the ``pooled`` within-group covariance.

    Moments are three matrices over channel pairs, using the samples that have both channels: the
    sample count, the sum of the first channel, and the sum of products.
    """

    by_peers: DataFrame
    overall: np.ndarray
    pooled: np.ndarray

    @classmethod
    def fit(cls, readings: DataFrame) -> BaselineModel:
        batch_moments = readings.select("peers", "reading").mapInArrow(
            _partial_moments, "peers string, moments array<double>"
        )
        by_peers = checkpoint(
            batch_moments.groupBy("peers").agg(_elementwise_sum("moments"))
        )
        scatter = arrow_udf(_scatter_matrices, "array<double>")("moments")
        global_group = by_peers.withColumn("scatter", scatter).groupBy(lit("all"))
        totals = global_group.agg(
            _elementwise_sum("moments"), _elementwise_sum("scatter")
        ).first()
        shape = (len(CHANNELS), len(CHANNELS))
        if totals is None:
            return cls(by_peers, np.zeros((3, *shape)), np.zeros(shape))
        overall = np.reshape(totals.moments, (3, *shape))
        return cls(
            by_peers,
            overall,
            np.reshape(totals.scatter, shape) / np.maximum(overall[0], 1),
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Add each reading's ``score`` and its most anomalous ``channel``.

        Peer groups are salted into chunks of bounded size, with one copy of the moments per chunk.
        """
        num_chunks = ceil(count("*") / READINGS_PER_TASK).alias("lots")
        chunk_counts = broadcast_if_small(readings.groupBy("peers").agg(num_chunks))
        salted_readings = readings.join(chunk_counts, "peers").select(
            *readings.columns, pmod(xxhash64("record_id"), "lots").alias("lot")
        )
        models = self.by_peers.where(col("peers") != NO_PEER_GROUP).join(
            chunk_counts, "peers"
        )
        replicated_models = models.selectExpr(
            "peers AS of", "explode(sequence(0L, lots - 1))", "moments"
        )
        schema = readings.withColumns({"score": lit(0.0), "channel": lit("")}).schema
        score_fn = partial(_score_chunk, self.overall, self.pooled)
        return (
            salted_readings.groupBy("peers", "lot")
            .cogroup(replicated_models.groupBy("of", "col"))
            .applyInArrow(
                lambda lot, model: score_fn(lot.drop_columns("lot"), model), schema
            )
        )


def _elementwise_sum(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(col(column)))).alias(column)


def _to_masked_matrix(readings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the readings as a matrix, with masks for usable and non-finite values."""
    flat = pc.list_flatten(readings)
    values = np.asarray(flat.fill_null(0.0)).reshape(-1, len(CHANNELS))
    present = np.asarray(flat.is_valid()).reshape(values.shape)
    is_finite = np.isfinite(values)
    usable = present & is_finite & values.any(axis=1, keepdims=True)
    return np.where(usable, values, 0.0), usable, ~is_finite


def _partial_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, usable, _ = _to_masked_matrix(batch["reading"])
        peers = batch["peers"].dictionary_encode()
        moments = []
        for group_idx in range(len(peers.dictionary)):
            in_group = peers.indices.to_numpy() == group_idx
            x = values[in_group]
            mask = usable[in_group].astype(float)
            moments.append(np.ravel([mask.T @ mask, x.T @ mask, x.T @ x]))
        yield pa.record_batch({"peers": peers.dictionary, "moments": moments})


def _scatter_matrix(moments: np.ndarray) -> np.ndarray:
    counts, sums, products = moments.reshape(3, len(CHANNELS), len(CHANNELS))
    return products - sums * sums.T / np.maximum(counts, 1)


def _scatter_matrices(moments: pa.Array) -> pa.Array:
    return pa.array([_scatter_matrix(row.values.to_numpy()).ravel() for row in moments])


def _invert_covariance(covariance: np.ndarray) -> np.ndarray:
    """Return the regularised inverse of a covariance matrix.

    Entries are estimated pairwise from different samples, so eigenvalues may be negative.
    """
    ridge = np.maximum(RELATIVE_VARIANCE_FLOOR * np.diag(covariance), VARIANCE_FLOOR)
    scale = np.outer(np.sqrt(ridge), np.sqrt(ridge))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / scale)
    return (eigenvectors / (np.abs(eigenvalues) + 1)) @ eigenvectors.T / scale


def _score_chunk(
    overall: np.ndarray, pooled: np.ndarray, lot: pa.Table, model: pa.Table
) -> pa.Table:
    moments = overall
    covariance = _scatter_matrix(overall) / np.maximum(overall[0], 1)
    if len(model):
        moments = model["moments"][0].values.to_numpy().reshape(overall.shape)
        covariance = (_scatter_matrix(moments) + POOLED_SAMPLES * pooled) / (
            moments[0] + POOLED_SAMPLES
        )
    counts, sums, _ = np.diagonal(
        np.where(moments[0] > 0, moments, overall), axis1=1, axis2=2
    )
    values, usable, non_finite = _to_masked_matrix(lot["reading"].combine_chunks())
    deviations = values - sums / np.maximum(counts, 1)

    is_blank = ~usable.any(axis=1) & _has_values(lot["reading"])
    scores = np.where(is_blank, INVALID_READING_SCORE, 0.0)
    channels = np.full(len(lot), len(CHANNELS))
    patterns = usable @ (1 << np.arange(len(CHANNELS)))
    for pattern in np.unique(patterns[patterns > 0]):
        rows = np.flatnonzero(patterns == pattern)
        cols = np.flatnonzero(usable[rows[0]])
        deviation = deviations[np.ix_(rows, cols)]
        precision = _invert_covariance(covariance[np.ix_(cols, cols)])
        weighted_deviation = deviation @ precision
        # The Wilson-Hilferty cube-root transform makes a chi-squared variable approximately normal.
        variance = 2 / (9 * len(cols))
        joint_score = (
            np.cbrt((weighted_deviation * deviation).mean(axis=1)) - 1 + variance
        ) / np.sqrt(variance)
        # Squared standardised residual of each channel given all the others. The joint score
        # dilutes a single faulty channel, so the largest residual is also scored on its own,
        # after subtracting the maximum expected by chance for this many channels.
        sq_residuals = weighted_deviation**2 / np.diag(precision)
        channel_score = np.sqrt(
            np.maximum(sq_residuals.max(axis=1) - 2 * np.log(2 * len(cols)), 0)
        )
        scores[rows], channels[rows] = (
            np.maximum(joint_score, channel_score),
            cols[sq_residuals.argmax(axis=1)],
        )
    is_invalid = non_finite.any(axis=1)
    scores[is_invalid], channels[is_invalid] = INVALID_READING_SCORE, non_finite[
        is_invalid
    ].argmax(axis=1)
    channel_names = pa.array([*CHANNELS, BLANK_PAGE]).take(channels)
    return lot.append_column("score", pa.array(scores)).append_column(
        "channel", channel_names
    )


def _has_values(readings: pa.ChunkedArray) -> np.ndarray:
    return (
        np.asarray(pc.list_flatten(readings).is_valid())
        .reshape(-1, len(CHANNELS))
        .any(axis=1)
    )


def sensor_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of consecutive samples that deviate from their car's baseline.

    Outliers inflate the covariance and can mask themselves, so the model is refitted without the
    samples flagged by the first fit. Non-finite readings and blank pages are reported separately,
    as ``is_broken``, so that they do not hide a longer fault around them.
    """
    events = read_table(spark, data_dir, "telemetry_events")
    readings = checkpoint(extract_channel_readings(events))
    is_normal = col("score") <= SUSPECT_SCORE
    baseline = BaselineModel.fit(
        BaselineModel.fit(readings).score(readings).where(is_normal)
    )
    timeline = build_session_timeline(events)
    scored = timeline.settle(baseline.score(readings).drop("reading"))
    return (
        timeline.scan(
            scored, last_normal=previous_non_null(when(is_normal, col("record_id")))
        )
        .where(~is_normal)
        .withColumn("is_broken", col("score") == INVALID_READING_SCORE)
        .groupBy("session_id", *PEER_GROUP_KEY, "last_normal", "is_broken")
        .agg(
            first_sample_value("record_id").alias("first_record_id"),
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            count("*").alias("samples"),
            F.max("score").alias("peak_score"),
            F.max(struct("score", "channel"))["channel"].alias("channel"),
        )
        .where(col("peak_score") > ALARM_SCORE)
        .selectExpr("first_record_id", "* EXCEPT (first_record_id, last_normal)")
    )
