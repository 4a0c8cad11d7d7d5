"""Tests that approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from kerbstone.plans.racing.car_state import tyre_operating_ranges
from kerbstone.plans.usage.activity import active_driver_estimates
from kerbstone.plans.usage.timeliness import ingest_latency_percentiles
from tests.awkward import generate_edge_case_rows
from tests.builders import DAY, event, collect_rows
from tests.comparing import run_sql

RANK_ERROR = 0.005

LATENCIES_SQL = """
SELECT topic, received_at::DATE,
       list_sort(list(floor(epoch_us(received_at) / 1000)::BIGINT - event_time))
FROM telemetry_events GROUP BY ALL ORDER BY 1, 2
"""
TYRE_READINGS_SQL = """
WITH samples AS (
    SELECT * FROM telemetry_events WHERE session_id <> ''
    QUALIFY record_id = min(record_id) OVER (PARTITION BY topic, usuario_id, session_id, event_id)),
readings AS (
    SELECT max(nullif(statics.CarModel, '')) OVER (PARTITION BY session_id) AS car,
           ['FL', 'FR', 'RL', 'RR'][place] AS wheel, channel,
           if(channel = 'WheelPressure', physics.WheelPressure, physics.TyreCoreTemp)[place] AS x
    FROM samples, range(1, 5) p(place), (VALUES ('TyreCoreTemp'), ('WheelPressure')) c(channel))
SELECT car, wheel, channel, list_sort(list(x::DOUBLE)) FROM readings
WHERE car IS NOT NULL AND isfinite(x) AND x > 0 GROUP BY ALL ORDER BY 1, 2, 3
"""
DISTINCT_COUNTS_SQL = """
WITH seen AS (
    SELECT received_at::DATE AS d, nullif(usuario_id, '') AS who,
           (topic, usuario_id, session_id, event_id) AS what
    FROM telemetry_events)
SELECT today, count(*) FILTER (d = today), count(DISTINCT who) FILTER (d = today),
       count(DISTINCT what) FILTER (d = today), count(DISTINCT who), count(DISTINCT what)
FROM (SELECT DISTINCT d AS today FROM seen) JOIN seen ON d BETWEEN today - 6 AND today
GROUP BY ALL ORDER BY 1
"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data, large_sample_dir):
    if request.param == "sample":
        return large_sample_dir
    anonymous_events = [event(-days, days * DAY, usuario_id="") for days in (6, 7, 30)]
    data.add(
        "telemetry_events",
        generate_edge_case_rows("telemetry_events") + anonymous_events,
    )
    return data.path


def pair_with_exact_results(estimates_df, sql, data_dir):
    exact_rows = zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns))
    return list(zip(collect_rows(estimates_df), exact_rows, strict=True))


def assert_quantiles(estimates, probabilities, sorted_values):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (probability + RANK_ERROR) * len(sorted_values)
        assert upper_rank >= (probability - RANK_ERROR) * len(sorted_values)


def test_latency_percentiles(spark, data_dir):
    report_df = ingest_latency_percentiles(spark, data_dir)
    for row, (*key, values) in pair_with_exact_results(
        report_df, LATENCIES_SQL, data_dir
    ):
        assert row[:4] == (*key, len(values), values[-1])
        assert_quantiles(row[4:], (0.5, 0.95, 0.99), values)


def test_tyre_ranges(spark, data_dir):
    report_df = tyre_operating_ranges(spark, data_dir)
    for row, (*key, values) in pair_with_exact_results(
        report_df, TYRE_READINGS_SQL, data_dir
    ):
        assert row[:4] == (*key, len(values))
        assert_quantiles(row[4:], (0.05, 0.5, 0.95), values)


def test_distinct_counts(spark, data_dir):
    report_df = active_driver_estimates(spark, data_dir)
    for row, exact_row in pair_with_exact_results(
        report_df, DISTINCT_COUNTS_SQL, data_dir
    ):
        assert row[:2] == exact_row[:2]
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)
