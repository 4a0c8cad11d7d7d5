"""Tests that ordered scans and joins match a sequential reference and split hot keys across tasks."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct

from kerbstone.operators import timeline
from kerbstone.operators.joins import lookup_join, broadcast_if_small
from kerbstone.operators.timeline import Timeline, as_of_join
from kerbstone.session import setting
from tests.builders import collect_rows, collect_values


def generate_random_rows(count=400):
    rng = Random(2)
    keys = ["hot", "hot", "hot", "warm", None, *"abcdefgh"]
    return [
        (i, rng.choice(keys), rng.randint(-5, 5), rng.choice([None] * 6 + [1, 2, 3]))
        for i in rng.sample(range(count), count)
    ]


def group_by_key(rows):
    sequences = defaultdict(list)
    for row_id, key, _, value in sorted(rows, key=lambda row: (row[2], row[0])):
        sequences[key].append((row_id, value))
    return sequences.values()


@pytest.fixture(params=["plain", "sliced"])
def frame(request, spark):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    return spark.createDataFrame(
        generate_random_rows(), "id int, key string, time int, value int"
    )


def test_scans_match_sequential_loop_per_key(frame, request):
    key_timeline = Timeline(["key"], ["time", "id"], like=frame)
    assert key_timeline.is_sliced == ("sliced" in request.node.name)
    scanned = key_timeline.scan(
        frame,
        latest=timeline.last_non_null("value"),
        previous=timeline.previous_non_null("value"),
        after=timeline.next_row("id"),
        number=timeline.row_number(),
        highest=timeline.running_max("value"),
        lowest_before=timeline.preceding_min("value"),
    )
    expected = []
    for sequence in group_by_key(generate_random_rows()):
        for n, (row_id, _) in enumerate(sequence):
            preceding, running = (
                [v for _, v in sequence[:end] if v] for end in (n, n + 1)
            )
            next_row = {"id": sequence[n + 1][0]} if n + 1 < len(sequence) else None
            last_values = [[None, *values][-1] for values in (running, preceding)]
            extremes = max(running, default=None), min(preceding, default=None)
            expected.append((row_id, *last_values, next_row, n + 1, *extremes))
    assert collect_rows(scanned.drop("key", "time", "value")) == sorted(expected)


def test_scans_can_be_chained(frame):
    key_timeline = Timeline(["key"], ["time", "id"], like=frame)
    lagged = key_timeline.settle(
        key_timeline.scan(frame, before=timeline.previous_non_null(struct("value")))
    )
    has_changed = ~struct("value").eqNullSafe(col("before"))
    numbered = key_timeline.scan(
        lagged, stretch=timeline.running_sum(has_changed.cast("int"))
    )
    expected = []
    for sequence in group_by_key(generate_random_rows()):
        run_number, previous_value = 0, object()
        for row_id, value in sequence:
            run_number = run_number + (value != previous_value)
            previous_value = value
            expected.append((row_id, run_number))
    assert collect_rows(numbered, "id", "stretch") == sorted(expected)


def test_as_of_join_matches_brute_force_search(frame):
    needs_match = col("id") % 2 == 0
    lookup_value = col("value")
    matched = as_of_join(
        frame,
        ["key"],
        "time",
        "id",
        wanted=needs_match,
        offered=lookup_value,
        name="found",
    )
    rows, expected = generate_random_rows(), []
    for row_id, key, time, _ in rows:
        candidates = [
            (t, i, value) for i, k, t, value in rows if k == key and t <= time and value
        ]
        if row_id % 2 == 0:
            expected.append((row_id, max(candidates)[2] if candidates else None))
    assert collect_rows(matched, "id", "found") == sorted(expected)


def test_hot_key_is_split_even_with_equal_timestamps(spark):
    total = 1_500_000
    df = spark.range(total).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 100) AS key", "0 AS time"
    )
    key_timeline = Timeline(["key"], ["time", "id"], like=df)
    max_slice_size = (
        key_timeline.with_slice(df).groupBy("key", "_slice").count().agg(F.max("count"))
    )
    assert max_slice_size.first()[0] < total / 12

    numbered = key_timeline.scan(df, number=timeline.row_number())
    assert numbered.where("key = -1 AND number <> id div 3 + 1").isEmpty()


def test_plan_stays_small_with_thousands_of_slice_boundaries(spark, tiny_slices):
    df = spark.range(200_000).selectExpr("id", "id % 2 AS key")
    with setting(spark, "spark.sql.shuffle.partitions", "4096"):
        key_timeline = Timeline(["key"], ["id"], like=df)
    assert key_timeline.with_slice(df).agg(F.max("_slice")).first()[0] > 16_000

    mismatches = key_timeline.scan(df, number=timeline.row_number()).where(
        "number <> id div 2 + 1"
    )
    assert len(mismatches._jdf.queryExecution().optimizedPlan().toString()) < 50_000
    assert mismatches.count() == 0


def test_lookup_join_allows_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    facts = session.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id div 100) AS key", "xxhash64(id) AS value"
    )
    peaks = facts.groupBy("key").agg(F.max("value").alias("peak"))
    counts = (
        lookup_join(facts, peaks, "key")
        .groupBy("key")
        .agg(count_if(expr("value = peak")))
    )

    assert {count for _, count in counts.collect()} == {1}
    assert "skew=true" in counts._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("kerbstone.operators.joins.MAX_BROADCAST_BYTES", limit)
    with setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"):
        joined = lookup_join(
            spark.range(1000), broadcast_if_small(spark.range(100)), "id", "inner"
        )
        assert collect_values(joined, "id") == list(range(100))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_oversized_slice_boundaries_are_joined_without_broadcast(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr("kerbstone.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    df = spark.range(300).selectExpr("id", "repeat(string(id % 2), 5000) AS key")
    with setting(spark, "spark.sql.adaptive.autoBroadcastJoinThreshold", "-1"):
        key_timeline = Timeline(["key"], ["id"], like=df)
        numbered = key_timeline.scan(df, number=timeline.row_number()).drop("key")
        assert sorted(numbered.collect()) == [(i, i // 2 + 1) for i in range(300)]
    assert key_timeline.is_sliced
    assert "Broadcast" not in numbered._jdf.queryExecution().executedPlan().toString()


def test_scan_of_empty_dataframe_returns_no_rows(spark, tiny_slices):
    df = spark.range(0).withColumn("key", col("id"))
    scanned = Timeline(["key"], ["id"], like=df).scan(df, number=timeline.row_number())
    assert collect_values(scanned, "number") == []
