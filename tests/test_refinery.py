"""Test incremental loads from the consumer's bronze table to gold, which read only affected data."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, format_string, lit

from kerbstone.model.pages import GRAPHICS, STATIC
from kerbstone.plans.ingest.messages import deduplicate_readable
from kerbstone.plans.lake import session_files
from kerbstone.plans.lake.daily_merge import SilverEvents
from kerbstone.plans.lake.gold import GOLD_TABLES, GoldTables
from kerbstone.settings import ConsumerSettings
from kerbstone.sources.filesystem import FileSystem
from kerbstone.sources.tables import read_table
from kerbstone.streaming.lake import LakeStream
from tests import builders as b
from tests.builders import collect_rows
from tests.scans import files_opened, count_files_scanned, count_parquet_rows

STINT_COLUMNS = ("tyre_set", "track", "laps", "clean_laps", "mean_ms", "ms_per_lap")


def make_lap_message(offset, lap_no, last_lap_ms, tyre_set=1, seconds=100, **fields):
    payload = {
        "CompletedLaps": lap_no,
        "ILastTime": last_lap_ms,
        "CurrentTyreSet": tyre_set,
    }
    body = b.envelope(
        lap_no, payload=payload | {"IsValidLap": 1, "IsInPitLane": 0}, **fields
    )
    return b.message(offset, b.framed(body), seconds, topic=GRAPHICS.topic)


def test_stints_match_bronze_after_late_events_and_crash_between_layers(
    spark, data, target, monkeypatch
):
    def make_stream():
        return LakeStream(spark, ConsumerSettings(data.table("topic_messages"), target))

    def read_stints():
        return collect_rows(
            GoldTables(spark, target).read("tyre_stints"), *STINT_COLUMNS
        )

    def fail_after_silver_commit(self, silver):
        if silver.last_commit() > 1:
            raise OSError("power cut")

    # Laps 0 to 2 take 90, 92 and 97 s on the first tyre set; lap 3 takes 91 s on the second.
    laps = [
        make_lap_message(0, 0, 0),
        make_lap_message(1, 1, 90_000),
        make_lap_message(2, 2, 92_000),
        make_lap_message(3, 3, 97_000, 2),
    ]
    unattributed = [
        make_lap_message(5, 0, 0, usuario_id=""),
        make_lap_message(6, 0, 0, session_id="no_session"),
    ]
    data.add(
        "topic_messages",
        [
            *laps,
            make_lap_message(4, 4, 91_000, 2),
            *unattributed,
            b.message(9, b"junk"),
        ],
    )
    make_stream().drain()
    assert read_stints() == [
        (1, None, 3, 3, 93_000, pytest.approx(3500)),
        (2, None, 2, 1, 91_000, None),
    ]

    # This duplicate is consumed last but has the earliest broker timestamp.
    earlier_duplicate = make_lap_message(7, 3, 94_000, 2, seconds=50)
    track_message = b.message(
        0, b.framed(b.envelope(payload={"Track": "Ring"})), topic=STATIC.topic
    )
    data.add(
        "topic_messages",
        [
            earlier_duplicate,
            track_message,
            laps[1],
            make_lap_message(8, 1, 1, seconds=200),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(GoldTables, "refresh", fail_after_silver_commit)
        make_stream().drain()
    make_stream().drain()
    assert read_stints() == [
        (1, "Ring", 3, 3, 92_000, pytest.approx(2000)),
        (2, "Ring", 2, 1, 91_000, None),
    ]
    assert collect_rows(make_stream().refinery.landed(1, 3), "msg_offset") == [
        (0,),
        (7,),
        (8,),
    ]
    assert SilverEvents(spark, target).ledger().count() == 10


def test_avro_messages_propagate_from_bronze_to_gold(spark, data, target):
    fields = [{"name": name, "type": "int"} for name in ("CompletedLaps", "ILastTime")]
    data.add("schema_registry", [b.registration(GRAPHICS.topic, 1, fields)])
    # Avro-encoded events '1' and '2' for user 'u' in session 's': lap 0, then lap 1 after 50 ms.
    bodies = [
        b"\x021\0\0\x02s\x02u\0\0" + b"\0\0",
        b"\x022\0\0\x02s\x02u\0\0" + b"\x02\x64",
    ]
    messages = [
        b.message(i, b.framed(body), topic=GRAPHICS.topic)
        for i, body in enumerate(bodies)
    ]
    data.add("topic_messages", messages)
    avro_options = {"registry_dir": data.path, "body_format": "avro"}
    stream = LakeStream(
        spark, ConsumerSettings(data.table("topic_messages"), target, **avro_options)
    )
    stream.drain()
    gold_laps = collect_rows(
        stream.refinery.gold.read("laps"), "usuario_id", "lap_no", "lap_ms"
    )
    assert gold_laps == [("u", 0, 50), ("u", 1, None)]


def test_single_session_load_skips_files_of_other_sessions(
    spark, data, target, monkeypatch
):
    data.add(
        "topic_messages",
        [make_lap_message(offset, offset, 90_000) for offset in range(2)],
    )
    messages_df = deduplicate_readable(
        read_table(spark, data.path, "topic_messages")
    ).cache()
    silver = SilverEvents(spark, target)
    gold = GoldTables(spark, target)

    def replicate_across_sessions(session_numbers):
        session_number = explode(lit(list(session_numbers)))
        replicated_df = messages_df.where("msg_offset = 0").withColumn(
            "partition_no", session_number
        )
        return replicated_df.withColumn(
            "session_id", format_string("s%d", "partition_no")
        )

    silver.apply(replicate_across_sessions(range(10)))
    silver.apply(replicate_across_sessions(range(10, 110)))
    gold.refresh(silver)
    with files_opened() as opened_files:
        silver.apply(messages_df.where("msg_offset = 1"))
        gold.refresh(silver)

    partitions_read = {
        tuple(file.split("/")[-4:-1:2])
        for file in opened_files
        if "/silver_events/" in file
    }
    assert sorted(int(commit) for commit, _ in partitions_read) == [1, 3]
    assert len({file.split("/")[-2] for file in opened_files}) == 1
    pace_df = gold.read("session_pace")
    assert collect_rows(pace_df.where("laps > 1"), "session_id", "best_ms") == [
        ("s1", 90_000)
    ]
    assert pace_df.count() == 110
    gold.fold()
    assert collect_rows(gold.read("session_pace")) == collect_rows(pace_df)
    assert len({file.split("/")[-3] for file in gold.read("laps").inputFiles()}) == 1

    session_keys_df = spark.sql("SELECT 's1' AS session_id")
    assert count_files_scanned(silver.ledger(silver.files.locate(session_keys_df))) == 2
    assert count_files_scanned(silver.ledger()) > 20
    monkeypatch.setattr(session_files, "IDS_PER_FILTER", 0)
    assert (
        collect_rows(silver.ledger(silver.files.locate(session_keys_df)), "session_id")
        == [("s1",)] * 2
    )


def test_refresh_reads_only_new_events_and_one_row_per_lap(spark, data, target):
    def make_message(offset, lap_no):
        payload = {"CompletedLaps": lap_no, "ILastTime": 90_000 + lap_no}
        body = b.framed(b.envelope(offset, payload=payload))
        return b.message(offset, body, topic=GRAPHICS.topic)

    data.add(
        "topic_messages",
        [make_message(offset, offset // 1000) for offset in range(3005)],
    )
    messages_df = deduplicate_readable(read_table(spark, data.path, "topic_messages"))
    silver = SilverEvents(spark, target)
    gold = GoldTables(spark, target)
    silver.apply(messages_df.where("msg_offset < 3000"))
    gold.refresh(silver)
    silver.apply(messages_df.where("msg_offset >= 3000"))
    with files_opened() as opened_files:
        gold.refresh(silver)

    # Five new events, three laps, one session row and one index entry.
    assert count_parquet_rows(opened_files) == 5 + 3 + 1 + 1
    expected_laps = [(0, 90_001), (1, 90_002), (2, 90_003), (3, None)]
    assert collect_rows(gold.read("laps"), "lap_no", "lap_ms") == expected_laps


def test_gold_matches_full_load_after_out_of_order_loads_and_failed_refresh(
    spark, data, target, monkeypatch
):
    rng = random.Random(0)
    graphics_choices = {
        "CompletedLaps": [0, 1, 2, 3, None],
        "ILastTime": [0, 90_000, 91_000, 92_000, None],
        "IsValidLap": [1] * 20 + [0, None],
        "IsInPitLane": [0] * 20 + [1, None],
        "CurrentTyreSet": [1, 2, 3, None],
        "RainIntensity": [0, 1, 2, None],
    }

    def make_random_message(offset):
        kind = rng.choice([GRAPHICS] * 9 + [STATIC])
        field_choices = (
            graphics_choices if kind is GRAPHICS else {"Track": ["", "Park", "Ring"]}
        )
        payload = {name: rng.choice(values) for name, values in field_choices.items()}
        # Only one session has duplicate events, so the others are merged rather than revised.
        session_no = rng.randrange(12)
        body = b.envelope(
            offset if session_no else offset % 4, offset, session_id=f"s{session_no}"
        )
        broker_time = rng.randrange(9 * b.DAY)
        return b.message(
            offset, b.framed(body | {"payload": payload}), broker_time, topic=kind.topic
        )

    def fail_on_gold_marker(filesystem, path, original_mark=FileSystem.mark):
        if "/gold_sessions/" in path:
            raise OSError("power cut")
        original_mark(filesystem, path)

    data.add("topic_messages", list(map(make_random_message, range(240))))
    messages_df = deduplicate_readable(
        read_table(spark, data.path, "topic_messages")
    ).cache()
    silver = SilverEvents(spark, target)
    gold = GoldTables(spark, target)
    for load_filter in ("msg_offset < 100", "msg_offset > 105"):
        silver.apply(messages_df.where(load_filter))
        gold.refresh(silver)
    assert collect_rows(silver.revised(0)) == [("s0",)]
    silver.apply(messages_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileSystem, "mark", fail_on_gold_marker)
        gold.refresh(silver)
    gold.refresh(silver)

    full_load_silver = SilverEvents(spark, f"{target}/once")
    full_load_gold = GoldTables(spark, f"{target}/once")
    full_load_silver.apply(messages_df)
    full_load_gold.refresh(full_load_silver)
    for name in GOLD_TABLES:
        assert collect_rows(gold.read(name)) == list(
            map(pytest.approx, collect_rows(full_load_gold.read(name)))
        )


def test_sessionless_events_are_deduplicated_only_within_their_hour(
    spark, data, target
):
    event_times = [0, 0, 5 * b.HOUR]
    bodies = [
        b.framed(b.envelope(1, seconds, session_id="")) for seconds in event_times
    ]
    data.add(
        "topic_messages",
        [b.message(*offset_and_body) for offset_and_body in enumerate(bodies)],
    )
    messages_df = deduplicate_readable(read_table(spark, data.path, "topic_messages"))
    silver = SilverEvents(spark, target)
    silver.apply(messages_df.where("msg_offset <> 1"))
    with files_opened() as opened_files:
        silver.apply(messages_df.where("msg_offset = 1"))
    assert (
        count_parquet_rows({file for file in opened_files if "/ledger/" in file}) == 1
    )
    assert collect_rows(silver.read(), "msg_offset", "copies") == [(0, 2), (2, 1)]
