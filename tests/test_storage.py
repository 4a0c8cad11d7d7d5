"""Tests for output table idempotency and crash recovery, and for external system connectors."""

import re
import shutil
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from uuid import UUID

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.rows import collect_bounded
from kerbstone.session import resolve_output_dir, get_shared_root
from kerbstone.sources import sinks
from kerbstone.sources.database import build_uuid_range_predicates
from kerbstone.sources.sinks import (
    WRITE_ERRORS,
    AppendTable,
    SnapshotStore,
    create_empty_df,
)
from kerbstone.sources.topics import from_kafka_records, open_topic_store
from kerbstone.streaming import upserts
from tests.builders import EDGE_CASE_IDS, collect_rows, collect_values
from tests.scans import get_final_plan

SCHEMA = "id int, part string"
SPECIAL_PARTITION_VALUES = [
    "007",
    "a/b=c",
    "{x},y}",
    "*",
    "%41",
    "é ü",
    "a\\b",
    "..",
    "_hidden",
    "a:b#c?",
    None,
]


def create_table(spark, path):
    return AppendTable(spark, path, SCHEMA, key=["id"], partition_by=["part"])


@pytest.mark.parametrize("partition_limit", [100, 5])
def test_append_missing_skips_existing_rows(
    spark, target, monkeypatch, partition_limit
):
    monkeypatch.setattr(sinks, "PARTITIONS_PER_SCAN", partition_limit)
    rows = list(enumerate([*SPECIAL_PARTITION_VALUES, *EDGE_CASE_IDS, ""] * 2))
    table = create_table(spark, target)
    assert collect_rows(table.read()) == []
    for batch in (rows[:15], rows, [], rows):
        table.append_missing(spark.createDataFrame(batch, SCHEMA))
    assert collect_rows(table.read()) == rows


def test_partition_pruning_applies_above_per_scan_limit(spark, target, monkeypatch):
    monkeypatch.setattr(sinks, "PARTITIONS_PER_SCAN", 1)
    table = create_table(spark, target)
    table.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    missing_df = table.missing(spark.createDataFrame([(1, "a"), (3, "c")], SCHEMA))
    assert [Path(file).parent.name for file in missing_df.inputFiles()] == ["part=a"]
    assert collect_rows(missing_df) == [(3, "c")]


def test_orphaned_task_output_from_crashed_job_is_not_committed(
    spark, target, tmp_path
):
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    create_table(spark, str(tmp_path / "task")).append(df)
    shutil.copytree(
        tmp_path / "task", Path(target, "_temporary/0/task_202501010000_0001_m_000000")
    )
    table = create_table(spark, target)
    table.append_missing(df)
    assert collect_rows(table.read()) == [(1, "a")]


def test_snapshot_commit_is_atomic_across_tables(spark, target):
    snapshots = SnapshotStore(spark, target)
    snapshots.commit(a=spark.range(1), b=spark.range(1))
    with pytest.raises(WRITE_ERRORS):
        snapshots.commit(
            a=spark.range(2), b=spark.range(2).selectExpr("1 div (id - 1) AS id")
        )
    assert collect_values(snapshots.read("a", "id bigint"), "id") == [0]

    snapshots.commit(b=spark.range(3))
    assert [snapshots.read(name, "id bigint").count() for name in "abc"] == [1, 3, 0]


def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, target, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_FOLD", 2)
    table = upserts.UpsertTable(spark, target, SCHEMA, ["id"])
    assert collect_rows(table.read()) == []
    batches = [[(1, "a"), (2, "a")], [(2, "b")], [(3, "c")], [(1, "d")]]
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(spark.createDataFrame(batches[batch_id], SCHEMA), batch_id)

    assert collect_rows(table.read()) == [(1, "d"), (2, "b"), (3, "c")]
    assert collect_rows(table.read(1)) == [(1, "a"), (2, "b")]
    assert {int(Path(file).parent.name) for file in table.read(2).inputFiles()} == {
        1,
        2,
    }


def test_compaction_rewrites_only_recent_batches(spark, target, monkeypatch):
    monkeypatch.setattr(upserts, "BATCHES_PER_FOLD", 3)
    table = upserts.UpsertTable(spark, target, "id bigint", ["id"])
    for batch_id in range(6):
        table.upsert(
            spark.range(-batch_id, 1 - batch_id if batch_id else 1000, 1, 1), batch_id
        )
    assert collect_values(spark.read.parquet(f"{target}/{5:012d}"), "id") == [
        -5,
        -4,
        -3,
    ]
    assert table.read().count() == 1005


def test_limiting_compaction_levels_bounds_rows_written_per_batch(
    spark, target, monkeypatch
):
    monkeypatch.setattr(upserts, "BATCHES_PER_FOLD", 2)
    table = upserts.UpsertTable(
        spark, target, "id bigint, seen int", ["id"], fold_levels=1
    )
    for batch_id in range(20):
        changes = spark.range(batch_id, batch_id + 2, 1, 1).withColumn(
            "seen", lit(batch_id)
        )
        table.upsert(changes, batch_id)
    rows_written = [
        pq.read_table(f"{target}/{batch_id:012d}").num_rows for batch_id in range(20)
    ]
    assert rows_written == [2, 3] * 10
    assert collect_rows(table.read()) == [(i, min(i, 19)) for i in range(21)]


def test_scratch_dirs_are_unique_and_under_shared_root(spark):
    first = resolve_output_dir(spark, None)
    second = resolve_output_dir(spark, None)
    assert first != second
    assert first.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_root(spark)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


@pytest.mark.parametrize("count", [1, 2, 5])
def test_uuid_range_predicates_match_each_id_exactly_once(spark, count):
    numbers = [0, 2**127 - 1, 2**127, 2**128 // 5, 2**128 - 1]
    ids = spark.createDataFrame(
        [(str(UUID(int=number)),) for number in numbers], "id string"
    )
    match_count = expr(
        " + ".join(
            f"int({predicate})" for predicate in build_uuid_range_predicates(count)
        )
    )
    assert len(build_uuid_range_predicates(count)) == count
    assert collect_values(ids.withColumn("hits", match_count), "hits") == [1] * len(
        numbers
    )


def test_kafka_source_uses_topic_messages_schema_and_expected_options(spark):
    columns = "key binary, value binary, topic string, partition int, offset long"
    messages_df = from_kafka_records(
        create_empty_df(spark, f"{columns}, timestamp timestamp")
    )
    assert (
        messages_df.dtypes
        == create_empty_df(spark, TABLE_DDLS["topic_messages"]).dtypes
    )

    broker = open_topic_store(spark, "kafka://a:9092,b:9092")
    options = broker.source_options(["x", "y"], datetime(1970, 1, 2, tzinfo=UTC), 500)
    assert options.items() >= {
        ("kafka.bootstrap.servers", "a:9092,b:9092"),
        ("subscribe", "x,y"),
        ("startingTimestamp", "86400000"),
        ("maxOffsetsPerTrigger", "500"),
    }


def test_slow_topic_does_not_widen_pushdown_range_of_fast_topic(spark, target):
    table = AppendTable(spark, target, "topic string, n bigint", ["topic", "n"])
    table.append(spark.range(50_000).selectExpr("'fast' AS topic", "id AS n"))
    slow_df = spark.range(100).selectExpr("'slow' || id AS topic", "2 * id AS n")
    missing_df = table.missing(
        slow_df.union(spark.range(49_999, 50_002).selectExpr("'fast'", "id"))
    )
    assert missing_df.count() == 102
    pushed_filter_pattern = r"GreaterThanOrEqual\(n,(\d+)\),LessThanOrEqual\(n,(\d+)\)"
    ranges = set(re.findall(pushed_filter_pattern, get_final_plan(missing_df)))
    assert 100 < sum(int(high) - int(low) + 1 for low, high in ranges) < 203
