"""Tests that the daily merge computes load statistics and identifies new messages only once."""

from kerbstone.plans.lake.daily_merge import (
    SilverEvents,
    compute_load_stats,
    merge_pending_days,
)
from kerbstone.plans.lake.session_files import SessionBucketedTables
from kerbstone.sources.tables import read_table
from tests import builders as b
from tests.builders import collect_rows


def test_commits_load_stats_and_new_messages_without_rescanning(
    spark, data, target, monkeypatch
):
    def spy_apply(silver, decoded_df, load_stats_df, original_apply=SilverEvents.apply):
        scanned_files.append(load_stats_df.inputFiles())
        original_apply(silver, decoded_df, load_stats_df)

    def spy_add(
        bucketed_tables,
        commit,
        sessions,
        tables,
        original_add=SessionBucketedTables.add,
    ):
        scanned_files.append(
            [file for file in tables["ledger"].inputFiles() if "/ledger/" in file]
        )
        original_add(bucketed_tables, commit, sessions, tables)

    def run_merge():
        messages_df = read_table(spark, data.path, "topic_messages")
        merge_pending_days(messages_df, silver, loads_per_commit=1)
        assert collect_rows(silver.loads()) == collect_rows(
            compute_load_stats(messages_df)
        )
        return silver.last_commit()

    silver = SilverEvents(spark, target)
    scanned_files = []
    monkeypatch.setattr(SilverEvents, "apply", spy_apply)
    monkeypatch.setattr(SessionBucketedTables, "add", spy_add)
    assert run_merge() == 0

    event = b.framed(b.envelope(1))
    sessionless_event = b.framed(b.envelope(2, session_id=None))
    first_day_messages = [
        *2 * [b.message(1, event)],
        b.message(2, sessionless_event),
        b.message(3, None),
    ]
    redeliveries = [(1, event), (4, event), (5, sessionless_event)]
    data.add(
        "topic_messages",
        [*first_day_messages, *(b.message(*args, b.DAY) for args in redeliveries)],
    )
    assert (run_merge(), run_merge()) == (2, 2)
    assert collect_rows(
        silver.read(), "msg_offset", "session_id", "copies", "last_seen"
    ) == [
        (1, "s1", 2, b.at(b.DAY)),
        (2, "", 2, b.at(b.DAY)),
    ]
    assert scanned_files == [[]] * 4
