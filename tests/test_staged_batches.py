"""Tests that reused wide rows are staged on disk and pruned to the data that is needed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import get_json_object

from kerbstone.model.pages import GRAPHICS, PHYSICS
from kerbstone.plans.ingest.payload_schemas import payload_schema_inference
from kerbstone.plans.lake import catalog, gold
from kerbstone.session import staged
from kerbstone.settings import ProducerSettings
from kerbstone.sources.bodies import AvroBodyCodec
from kerbstone.sources.registry import read_registry
from kerbstone.sources.tables import read_table
from kerbstone.streaming.consumer import build_table_consumer_settings
from kerbstone.streaming.lake import LakeStream
from kerbstone.streaming.open_buckets import OpenBuckets
from kerbstone.streaming.producer import EventStream
from kerbstone.streaming.window_closing import WindowClosing
from tests import builders as b
from tests.builders import collect_rows
from tests.scans import get_final_plan


def inspect_first_call(owner, method_name, inspect_fn, run):
    """Abort ``run`` at its first call to a method and return ``inspect_fn`` of the input DataFrame."""

    def intercept(df, *_, **__):
        raise InterruptedError(inspect_fn(df))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        InterruptedError
    ) as exc_info:
        patch.setattr(owner, method_name, staticmethod(intercept))
        run()
    return exc_info.value.args[0]


@pytest.fixture
def events(spark, data):
    """Return one on-time event and one late event."""
    late_event = b.event(2, topic=GRAPHICS.topic, graphics={"Status": 2}) | {
        "received_at": b.at(900)
    }
    data.add("telemetry_events", [b.event(1, physics={"Gear": 3}), late_event])
    return read_table(spark, data.path, "telemetry_events")


def test_staging_preserves_rows_and_cleans_up_on_error(events):
    with pytest.raises(OSError, match="power cut"), staged(events) as staged_df:
        assert collect_rows(staged_df) == collect_rows(events)
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists()
        raise OSError("power cut")
    assert not file.parent.exists()


def test_window_closing_retains_payloads_only_for_late_rows(events, target):
    def collect_event_fields(df):
        return collect_rows(
            df, "event_time", "event.record_id", "event.graphics.Status"
        )

    stream = WindowClosing(events, target)
    rows = inspect_first_call(
        stream, "reduce", collect_event_fields, lambda: stream.write(events, 0)
    )
    assert rows == [(b.epoch_ms(0), None, None), (b.epoch_ms(0), 2, 2)]


def test_avro_encoding_uses_single_scan_for_all_topics(spark, data, events):
    gear_fields, status_fields = (
        [{"name": name, "type": "int"}] for name in ("Gear", "Status")
    )
    schemas = [
        b.registration(PHYSICS.topic, 1, gear_fields),
        b.registration(GRAPHICS.topic, 2, status_fields),
    ]
    data.add("schema_registry", schemas)
    codec = AvroBodyCodec(read_registry(spark, data.path))
    encoded = codec.encode(events)
    assert get_final_plan(encoded).count("FileScan") == 1
    payload = get_json_object(
        codec.as_json(encoded.record_id, encoded.body), "$.payload"
    )
    assert collect_rows(encoded, "record_id", payload) == [
        (1, '{"Gear":3}'),
        (2, '{"Status":2}'),
    ]


def test_outgoing_messages_are_encoded_once_and_not_cached(spark, data, events, target):
    stream = EventStream(spark, ProducerSettings(data.path, target))
    plan = inspect_first_call(
        stream.publisher,
        "send",
        lambda df: df._jdf.queryExecution().withCachedData().toString(),
        lambda: stream.write(events, 0),
    )
    assert "InMemoryRelation" not in plan and "to_json" not in plan


def test_open_buckets_drop_payload_columns(events, target):
    stream = OpenBuckets(events, target)
    columns = inspect_first_call(
        stream, "reduce", lambda df: df.columns, lambda: stream.write(events, 0)
    )
    assert not {"event", "physics", "graphics", "statics"} & set(columns)


def test_open_buckets_prune_payload_columns_from_scan(events, target):
    plan = get_final_plan(OpenBuckets(events, target).rows())
    assert "record_id" in plan and not any(
        name in plan for name in ("physics", "graphics")
    )


def test_schema_inference_deduplicates_messages_without_payloads(spark, data):
    payloads = [{"a": None}, {"a": 1, "b": [1.5]}, {"a": 2.5, "b": []}, {}]
    bodies = [b.framed(b.envelope(payload=payload)) for payload in payloads]
    data.add(
        "topic_messages",
        2 * [b.message(*offset_and_body) for offset_and_body in enumerate(bodies)],
    )
    fields = payload_schema_inference(spark, data.path)
    assert collect_rows(fields.drop("topic")) == [
        ("a", "string", 3, 1),
        ("b", "array<double>", 2, 0),
    ]
    min_by_lines = [
        line for line in get_final_plan(fields).splitlines() if "min_by" in line
    ]
    assert min_by_lines and not any("payload" in line for line in min_by_lines)


def test_large_load_is_repartitioned_before_silver(spark, data, target, monkeypatch):
    count = 10 * spark.sparkContext.defaultParallelism
    data.add(
        "topic_messages", [b.message(n, b.framed(b.envelope(n))) for n in range(count)]
    )
    monkeypatch.setattr(gold, "MESSAGES_PER_TASK", 5)
    partition_and_row_counts = inspect_first_call(
        gold.SilverEvents,
        "apply",
        lambda df: (df.rdd.getNumPartitions(), df.count()),
        lambda: gold.refresh_lake(
            read_table(spark, data.path, "topic_messages"), target
        ),
    )
    assert partition_and_row_counts == (count // 5, count)


def test_large_micro_batch_is_repartitioned_before_silver(
    spark, data, target, monkeypatch
):
    count = 10 * spark.sparkContext.defaultParallelism
    data.add(
        "topic_messages", [b.message(n, b.framed(b.envelope(n))) for n in range(count)]
    )
    monkeypatch.setattr(gold, "MESSAGES_PER_TASK", 5)
    stream = LakeStream(spark, build_table_consumer_settings(spark, data.path, target))
    partition_and_row_counts = inspect_first_call(
        gold.SilverEvents,
        "apply",
        lambda df: (df.rdd.getNumPartitions(), df.count()),
        lambda: stream.write(read_table(spark, data.path, "topic_messages"), 0),
    )
    assert partition_and_row_counts == (count // 5, count)


def test_column_statistics_avoid_exploding_arrays(spark, data):
    slips = [[1.0, -0.0, 0.0, None], [float("nan"), float("-inf"), 1.0], [], None]
    data.add(
        "telemetry_events", [b.event(1, physics={"WheelSlip": slip}) for slip in slips]
    )
    physics_df = read_table(spark, data.path, "telemetry_events").select("physics.*")
    statistics = catalog.column_statistics(physics_df, PHYSICS)
    assert "explode" not in get_final_plan(statistics)
    (slip_stats,) = collect_rows(statistics.where("field_name = 'WheelSlip'"))
    assert slip_stats[3:] == (4, 1, 4, 0.0, 1.0, 2)
