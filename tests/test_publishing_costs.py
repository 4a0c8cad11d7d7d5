"""Test that publishing a batch scans only each topic's own messages and counts them in one pass."""

import pytest
from pyspark.sql.functions import when

from kerbstone.model.pages import GRAPHICS, PHYSICS
from kerbstone.plans.delivery.journal import DeliveryJournal
from kerbstone.session import MAX_STAGING_WRITERS, staged
from kerbstone.settings import ProducerSettings
from kerbstone.sources.sinks import AppendTable
from kerbstone.sources.tables import read_table
from kerbstone.streaming.producer import EventStream
from tests import builders as b
from tests.builders import collect_rows, collect_values
from tests.scans import count_rows_scanned
from tests.test_producer import fail_topic


@pytest.fixture
def publish(spark, data, target):
    """Provide a function that publishes the events table as batch 0 and returns the stream."""

    def publish_first_batch():
        stream = EventStream(spark, ProducerSettings(data.path, target))
        stream.write(read_table(spark, data.path, "telemetry_events"), 0)
        return stream

    data.add("schema_registry", b.full_registry())
    return publish_first_batch


def test_topic_dead_letter_and_journal_writes_scan_only_relevant_messages(
    data, publish, monkeypatch
):
    def spy_append(table, rows, original_append=AppendTable.append):
        rows_scanned_by_table[table.path.split("/")[-1]] = count_rows_scanned(rows)
        original_append(table, rows)

    def fake_journal_write(journal, entry, *parts):
        for part in parts:
            if any("/scratch-" in file for file in part.inputFiles()):
                kinds_read_from_staging.update(collect_values(part, "event_kind"))

    rows_scanned_by_table = {}
    kinds_read_from_staging = set()
    monkeypatch.setattr(AppendTable, "append", spy_append)
    monkeypatch.setattr(DeliveryJournal, "_write", fake_journal_write)
    topics = [PHYSICS.topic, GRAPHICS.topic, "stray"] * 100
    data.add(
        "telemetry_events", [b.event(i, topic=topic) for i, topic in enumerate(topics)]
    )
    publish()
    assert rows_scanned_by_table == {
        PHYSICS.topic: 100,
        GRAPHICS.topic: 100,
        "dead_letters": 100,
    }
    assert kinds_read_from_staging == {"buffered"}


def test_journal_matches_dead_letters_after_crash_with_duplicate_and_null_ids(
    data, publish, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    delivered_events = [b.event(1), b.event(1), b.event(2) | {"record_id": None}]
    shared_id_events = [b.event(3), b.event(3, topic="stray")]
    null_id_event = b.event(5, topic="") | {"usuario_id": None, "event_id": None}
    undelivered_events = [b.event(4, topic=GRAPHICS.topic), null_id_event]
    data.add(
        "telemetry_events", [*delivered_events, *shared_id_events, *undelivered_events]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        fail_topic(patch, GRAPHICS.topic)
        patch.setattr(DeliveryJournal, "record_batch", simulate_crash)
        publish()

    journal_df = publish().journal.read()
    counts_by_topic = {
        PHYSICS.topic: {
            "enqueue": 4,
            "publish_ok": 3,
            "publish_error": 1,
            "buffered": 1,
        },
        GRAPHICS.topic: {"enqueue": 1, "publish_error": 1, "buffered": 1},
        "stray": {"enqueue": 1, "publish_error": 1, "buffered": 1},
        "": {"enqueue": 1, "publish_error": 1, "buffered": 1},
    }
    expected = [
        (topic, *entry)
        for topic, counts in counts_by_topic.items()
        for entry in counts.items()
    ]
    assert collect_rows(journal_df, "topic", "event_kind", "messages") == sorted(
        expected
    )


@pytest.mark.parametrize("count", [0, 100])
def test_staging_preserves_rows_and_bounds_file_count_for_any_partition_key(
    spark, count
):
    df = spark.range(count, numPartitions=1)
    with staged(df, when(df.id > 0, df.id - 50)) as staged_df:
        assert (staged_df.columns, collect_rows(staged_df)) == (
            df.columns,
            collect_rows(df),
        )
        assert len(staged_df.inputFiles()) == min(count, MAX_STAGING_WRITERS)
