"""Tests for a stream's periodic tasks: maintenance and reporting of observed counters."""

import logging
import threading
import time

import pytest
from pyspark.sql.functions import count

from kerbstone.settings import ConsumerSettings
from kerbstone.streaming import job
from kerbstone.streaming.consumer import BronzeStream, TopicStream
from tests import builders as b


@pytest.mark.parametrize("is_following", [False, True], ids=["drain", "follow"])
def test_maintenance_and_reporting_run_while_processing_backlog(
    spark, data, target, monkeypatch, caplog, is_following
):
    calls, stop_event = [], threading.Event()

    class SlowStream(TopicStream):
        name = "slow"

        def observed(self):
            return {"polled": count("*")}

        def write(self, batch, batch_id):
            calls.append(f"batch of {batch.count()}")
            time.sleep(1)
            if batch_id == 1:
                stop_event.set()

        def tend(self):
            calls.append("tend")

    caplog.set_level(logging.INFO, "kerbstone")
    monkeypatch.setattr(job, "TEND_SECONDS", 0.5)
    monkeypatch.setattr(job, "REPORT_SECONDS", 0.1)
    for size in (2, 3):
        data.add("topic_messages", [b.message(offset, None) for offset in range(size)])
    stream = SlowStream(
        spark, ConsumerSettings(data.table("topic_messages"), target, batch_limit=1)
    )
    if is_following:
        stream.follow(stop_event, 0.01)
    else:
        stream.drain()

    assert "tend" in calls[calls.index("batch of 2") : calls.index("batch of 3")]
    reports = [record.args[1] for record in caplog.records if "counters" in record.msg]
    assert {"batches": 1, "polled": 2} in reports
    assert reports[-1] == {"batches": 2, "polled": 5}


def test_consumer_counts_each_poll_once_when_writing_multiple_tables(
    spark, data, target
):
    valid_frame = b.framed(b.envelope())
    values = [valid_frame, valid_frame, None, b"\x07junk"]
    data.add(
        "topic_messages",
        [b.message(offset, value) for offset, value in enumerate(values)],
    )
    stream = BronzeStream(spark, ConsumerSettings(data.table("topic_messages"), target))
    stream.drain()
    assert stream.counters() == {
        "batches": 1,
        "polled": 4,
        "bytes": 2 * len(valid_frame) + 5,
        "tombstones": 1,
        "bad_frames": 1,
    }
