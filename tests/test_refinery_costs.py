"""Test that no stage between the topics and gold rescans a batch for each output table."""

import pytest

from kerbstone.model.pages import GRAPHICS, STATIC
from kerbstone.plans.ingest.messages import deduplicate_readable
from kerbstone.plans.lake.daily_merge import SilverEvents
from kerbstone.plans.lake.gold import GoldTables
from kerbstone.sources.tables import read_table
from kerbstone.streaming.consumer import BronzeStream, build_table_consumer_settings
from tests import builders as b
from tests.builders import collect_rows
from tests.test_refinery import make_lap_message


def test_gold_refresh_reads_ledger_once_for_laps_and_tracks(
    spark, data, target, monkeypatch
):
    def make_track_message(offset, track_name, **fields):
        body = b.envelope(payload={"Track": track_name}) | fields
        return b.message(offset, b.framed(body), topic=STATIC.topic)

    def spy_ledger(silver, of=None, original_ledger=SilverEvents.ledger):
        ledger_reads.append(of)
        return original_ledger(silver, of)

    laps = [
        make_lap_message(0, 0, 0),
        make_lap_message(1, 1, 90_000),
        make_lap_message(2, 1, 99_000),
        make_lap_message(3, 2, 1, usuario_id=None),
    ]
    tracks = [
        make_track_message(0, "Park"),
        make_track_message(1, "Ring"),
        make_track_message(2, "Valley", event_id=None),
    ]
    message_without_payload = b.message(
        4, b.framed(b.envelope(7)), topic=GRAPHICS.topic
    )
    data.add("topic_messages", [*laps, *tracks, message_without_payload])
    silver = SilverEvents(spark, target)
    gold = GoldTables(spark, target)
    ledger_reads = []
    silver.apply(deduplicate_readable(read_table(spark, data.path, "topic_messages")))
    monkeypatch.setattr(SilverEvents, "ledger", spy_ledger)
    gold.refresh(silver)
    gold_laps = collect_rows(gold.read("laps"), "lap_no", "lap_ms", "track")
    assert gold_laps == [(0, 90_000, "Park"), (1, None, "Park")]
    assert len(ledger_reads) == 1
