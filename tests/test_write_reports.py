"""Tests for the consumer's write reports and the offset ledger that prevents double counting."""

import random

import pytest

from kerbstone.operators.intervals import (
    collapse_to_intervals,
    explode_intervals,
    merge_intervals,
)
from kerbstone.plans.ingest import write_reports
from kerbstone.plans.ingest.windows import assign_windows
from kerbstone.plans.ingest.write_reports import WriteReports
from kerbstone.sources.filesystem import FileSystem
from tests.builders import collect_rows
from tests.scans import files_opened, count_parquet_rows


def landed(spark, **offsets_by_topic):
    """Build windowed rows with the given offsets per topic. Each window covers 300 offsets."""
    values_sql = ", ".join(
        f"('{topic}', array({str(list(offsets))[1:-1]}))"
        for topic, offsets in offsets_by_topic.items()
    )
    messages = spark.sql(
        f"SELECT col1 AS topic, explode(col2) AS number FROM VALUES {values_sql}"
    )
    return assign_windows(
        messages.selectExpr(
            "topic",
            "topic AS bronze_table",
            "0 AS partition_no",
            "bigint(number) AS msg_offset",
            "1000L * number AS event_time",
            "number % 2 AS schema_version",
            "'ann' AS usuario_id",
            "'s1' AS session_id",
        )
    )


@pytest.fixture
def reports(spark, target, monkeypatch):
    monkeypatch.setattr(write_reports, "BLOCK_BITS", 8)
    return WriteReports(spark, target)


def test_consecutive_numbers_collapse_to_intervals(spark):
    extremes = [-(2**63), 1 - 2**63, 2**63 - 2, 2**63 - 1]
    numbers = {
        *extremes,
        *range(-70, 200),
        *random.Random(0).sample(range(-900, 900), 1200),
    }
    df = spark.createDataFrame(2 * [(None, n) for n in numbers], "key string, n bigint")
    starts, ends = (
        sorted(n for n in numbers if n + step not in numbers) for step in (-1, 1)
    )
    intervals = collect_rows(collapse_to_intervals(df, ["key"], "n"), "first", "last")
    assert sorted(intervals) == list(zip(starts, ends))


def test_dense_numbers_are_pre_aggregated_before_sorting(spark, monkeypatch):
    monkeypatch.setattr(
        "kerbstone.operators.intervals.merge_intervals", lambda df, _: df
    )
    assert (
        collapse_to_intervals(
            spark.range(6400).selectExpr("0 key", "id"), ["key"], "id"
        ).count()
        == 100
    )


def test_overlapping_and_adjacent_intervals_are_merged(spark):
    rng = random.Random(0)
    starts = [(rng.randrange(2), rng.randrange(-60, 60)) for _ in range(60)]
    input_rows = [(key, first, first + rng.randrange(5)) for key, first in starts]
    input_rows += [
        (0, 2**63 - 2, 2**63 - 1),
        (0, 2**63 - 1, 2**63 - 1),
        (0, -(2**63), -(2**63)),
    ]
    union = {
        (key, n) for key, first, last in input_rows for n in range(first, last + 1)
    }
    intervals = spark.createDataFrame(
        input_rows, "key int, first long, last long"
    ).coalesce(1)
    merged = merge_intervals(intervals, ["key"])
    assert collect_rows(explode_intervals(merged, ["key"], "n")) == sorted(union)
    assert merged.count() == sum((key, n - 1) not in union for key, n in union)


def test_messages_are_reported_once_across_retries_and_redeliveries(
    spark, reports, monkeypatch
):
    def simulate_crash(self, path):
        raise OSError("power cut")

    reports.add(landed(spark, fast=[*range(290), *range(295, 600)], slow=[0]))
    second_batch = landed(spark, fast=range(590, 800), slow=[0, 1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "mark", simulate_crash)
        reports.add(second_batch)
    reports.add(second_batch)
    reports.add(landed(spark, fast=range(293)))

    columns = (
        "batch",
        "topic",
        "start_ms",
        "records",
        "schema_versions",
        "first_offset",
    )
    assert collect_rows(reports.read(), *columns) == [
        (1, "fast", 0, 295, [0, 1], 0),
        (1, "fast", 300_000, 300, [0, 1], 300),
        (1, "slow", 0, 1, [0], 0),
        (3, "fast", 600_000, 200, [0, 1], 600),
        (3, "slow", 0, 1, [1], 1),
        (4, "fast", 0, 3, [0, 1], 290),
    ]
    assert collect_rows(reports.messages(after=3), "msg_offset") == [
        (290,),
        (291,),
        (292,),
    ]
    assert collect_rows(reports.ledger(), "topic", "first", "last") == [
        ("fast", 0, 255),
        ("fast", 256, 292),
        ("fast", 295, 511),
        ("fast", 512, 767),
        ("fast", 768, 799),
        ("slow", 0, 1),
    ]


def test_rows_read_per_batch_stay_constant_as_history_grows(spark, reports):
    def add_batch_and_count_reads(start, end, slow_offset):
        batch = landed(
            spark,
            fast=range(start, end),
            gappy=range(start, end, 2),
            slow=[slow_offset],
        )
        with files_opened() as opened_files:
            reports.add(batch)
        return count_parquet_rows(opened_files)

    add_batch_and_count_reads(0, 256, 0)
    baseline_rows_read = add_batch_and_count_reads(256, 512, 1)
    add_batch_and_count_reads(512, 4864, 2)
    add_batch_and_count_reads(4864, 5120, 3)
    assert add_batch_and_count_reads(5120, 5376, 4) == baseline_rows_read == 1 + 128 + 1
