"""Tests that ingestion decodes each batch once and prunes payloads where they are not needed."""

import pytest

from kerbstone.model.pages import PHYSICS
from kerbstone.plans.ingest.write_reports import WriteReports
from kerbstone.sources.tables import read_table
from kerbstone.streaming import consumer, platform
from tests import builders as b
from tests.builders import collect_values
from tests.scans import get_final_plan


@pytest.fixture
def reports_read_payloads(monkeypatch):
    """Record, for each reported batch, whether selecting its offsets also reads its payloads."""

    def spy_add(reports, landed_df, original_add=WriteReports.add):
        payload_read_flags.append(
            "payload" in get_final_plan(landed_df.select("msg_offset"))
        )
        original_add(reports, landed_df)

    payload_read_flags = []
    monkeypatch.setattr(WriteReports, "add", spy_add)
    return payload_read_flags


def test_platform_reports_do_not_read_payloads(
    spark, data, target, reports_read_payloads
):
    data.add("schema_registry", b.full_registry([PHYSICS]))
    data.add("stored_files", [b.file_snapshot(1, 0, b.user_file_text("ann", "ann"))])
    data.add("page_captures", [b.capture(1, 1, PacketID=1)])
    outcomes_df = platform.capture_to_bronze_end_to_end(spark, data.path, target)
    assert (collect_values(outcomes_df, "landed"), reports_read_payloads) == (
        [1],
        [False],
    )


@pytest.mark.parametrize("load", [consumer.topics_to_bronze_stream])
def test_load_reports_do_not_read_payloads(
    spark, data, target, reports_read_payloads, load
):
    data.add("topic_messages", 2 * [b.message(1, b.framed(b.envelope()))])
    assert (load(spark, data.path, target).count(), reports_read_payloads) == (
        1,
        [False],
    )
