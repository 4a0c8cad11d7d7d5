"""Test writing tables and documents that have many small partitions."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from kerbstone.model.pages import GRAPHICS, PHYSICS
from kerbstone.plans.capture.user_caches import write_user_files
from kerbstone.sources.filesystem import FileSystem
from kerbstone.sources.small_files import write_partitions
from kerbstone.sources.tables import read_table
from kerbstone.streaming import consumer, lake, platform
from kerbstone.streaming.live_telemetry import DistinctEvents
from tests import builders as b
from tests.builders import collect_rows, collect_values

NUM_USERS = 70


def count_task_written_files(directory):
    """Count the data files, asserting that tasks wrote them directly.

    Hadoop's writer, which is slow for small files, would also leave checksum files.
    """
    assert not list(Path(directory).rglob(".part-*.crc"))
    return len(list(Path(directory).rglob("part-*")))


@pytest.fixture
def events(spark, data):
    """Create two events per user, in different windows within the same hour."""
    indexed_times = enumerate([0] * NUM_USERS + [300] * NUM_USERS)
    data.add(
        "telemetry_events",
        [
            b.event(n, seconds, usuario_id=f"u[{n % NUM_USERS}]")
            for n, seconds in indexed_times
        ],
    )
    return read_table(spark, data.path, "telemetry_events")


def test_direct_write_matches_spark_writer_partitions_and_rows(
    spark, tmp_path, monkeypatch
):
    keys = [None, "", "a/b %", "x=[1]", "plain", "plain"]
    df = spark.createDataFrame(
        [(key, b.at(1), [1.5]) for key in keys], ["key", "at", "slip"]
    )
    write = partial(
        write_partitions, df.coalesce(1).sortWithinPartitions("key"), columns=["key"]
    )
    write(f"{tmp_path}/own")
    monkeypatch.setattr(FileSystem, "mounted", lambda self, path: None)
    write(f"{tmp_path}/spark")
    direct_output, spark_output = (
        (
            {p.name for p in directory.glob("key=*")},
            collect_rows(spark.read.parquet(str(directory))),
        )
        for directory in (tmp_path / "own", tmp_path / "spark")
    )
    assert direct_output == spark_output


def test_failed_write_leaves_no_data_files(spark, tmp_path):
    df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "if(id < 3, 'a', raise_error('power cut')) v"
    )
    with pytest.raises(PySparkException, match="power cut"):
        write_partitions(df, str(tmp_path), ["id"])
    assert not list(tmp_path.rglob("part-*"))


def test_consumer_bronze_uses_direct_write(spark, data, target):
    data.add("topic_messages", [b.message(1, b.framed(b.envelope()))])
    bronze_df = consumer.topics_to_bronze_stream(spark, data.path, target)
    assert (
        collect_values(bronze_df, "msg_offset"),
        count_task_written_files(f"{target}/bronze"),
    ) == ([1], 1)


def test_user_files_use_direct_write(spark, target):
    string_columns = [
        lit("a").alias(name) for name in ("machine_uid", "email", "display_name")
    ]
    users_df = spark.range(3).selectExpr(
        "-id entry_no", "string(id) user_id", "id = 1 is_active"
    )
    write_user_files(
        users_df.select("*", *string_columns, lit(b.START).alias("created_at")), target
    )
    assert count_task_written_files(target) == 1
    user_file = json.loads(next(Path(target).rglob("part-*")).read_text())
    assert (user_file["active_user_id"], [u["id"] for u in user_file["users"]]) == (
        "1",
        ["2", "1", "0"],
    )


def test_flattened_tables_use_direct_write(spark, data, target):
    data.add(
        "topic_messages",
        [b.message(1, b.framed(b.envelope(payload={"SpeedKmh": 1.5})))],
    )
    flattened_df = consumer.flattened_bronze_landing(spark, data.path, target)
    assert (
        collect_values(flattened_df, "speed_kmh"),
        count_task_written_files(f"{target}/flat"),
    ) == ([1.5], 1)


def test_deduplicated_events_use_direct_write_and_preserve_payloads(
    spark, data, target
):
    payloads = [{"WheelSlip": [1.5, None], "Gear": 2}, {"WheelSlip": []}, {}, None]
    data.add(
        "telemetry_events", 2 * [b.event(n, physics=p) for n, p in enumerate(payloads)]
    )
    events_df = read_table(spark, data.path, "telemetry_events")
    stream = DistinctEvents(events_df, target)
    for batch_id in range(2):
        stream.write(stream.rows(), batch_id)
    assert collect_rows(stream.table.read(), *events_df.columns) == collect_rows(
        events_df.distinct()
    )
    assert count_task_written_files(target) == 1


def test_messages_held_for_schema_use_direct_write(spark, data, target):
    data.add("topic_messages", [b.message(1, b.framed(b.envelope()))])
    hold_options = {"registry_dir": data.path, "hold_unregistered": True}
    settings = consumer.build_table_consumer_settings(
        spark, data.path, target, **hold_options
    )
    stream = consumer.BronzeStream(spark, settings)
    stream.drain()
    assert count_task_written_files(f"{target}/bronze") == 0
    data.add("schema_registry", b.full_registry([PHYSICS]))
    stream.tend()
    assert count_task_written_files(f"{target}/bronze") == 1


def test_end_to_end_pipeline_uses_direct_write(spark, data, target):
    data.add("schema_registry", b.full_registry([PHYSICS]))
    data.add("stored_files", [b.file_snapshot(1, 0, b.user_file_text("ann", "ann"))])
    data.add("page_captures", [b.capture(1, 1, PacketID=1)])
    outcomes_df = platform.capture_to_bronze_end_to_end(spark, data.path, target)
    assert (
        collect_values(outcomes_df, "landed"),
        count_task_written_files(f"{target}/bronze"),
    ) == ([1], 1)


def test_offset_ledger_tracks_directly_written_messages(spark, data, target):
    data.add(
        "topic_messages", [b.message(n, b.framed(b.envelope(n))) for n in (1, 2, 4)]
    )
    offset_ranges_df = consumer.landed_offset_ranges(spark, data.path, target)
    assert collect_rows(offset_ranges_df, "first_offset", "last_offset") == [
        (1, 2),
        (4, 4),
    ]
    assert count_task_written_files(f"{target}/bronze") == 1


def test_gold_refreshes_from_directly_written_bronze(spark, data, target):
    body = b.framed(b.envelope(payload={"CompletedLaps": 0, "CurrentTyreSet": 2}))
    data.add("topic_messages", [b.message(1, body, topic=GRAPHICS.topic)])
    stints_df = lake.stream_bronze_to_gold(spark, data.path, target)
    assert (
        collect_values(stints_df, "tyre_set"),
        count_task_written_files(f"{target}/bronze"),
    ) == ([2], 1)
