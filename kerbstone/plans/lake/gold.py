"""Incremental processing of daily loads through bronze and silver into the gold race tables."""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    flatten,
    lit,
    regr_slope,
    size,
    stddev_samp,
    when,
)

from kerbstone.model.keys import MESSAGE_POSITION_KEY, USER_SESSION_KEY
from kerbstone.model.schemas import ENVELOPE_DDL, POSITION_DDL
from kerbstone.plans.ingest.messages import (
    MessageQuarantine,
    decode_messages,
    is_readable,
)
from kerbstone.plans.lake.daily_merge import (
    LOADS_PER_COMMIT,
    SilverEvents,
    load_day,
    iter_pending_loads,
)
from kerbstone.plans.lake.lap_states import (
    STATE_DDL,
    update_lap_states,
    extract_laps,
    find_changed_sessions,
)
from kerbstone.plans.lake.session_files import SessionBucketedTables
from kerbstone.session import checkpoint, resolve_output_dir, run_concurrently, staged
from kerbstone.sources.sinks import AppendTable
from kerbstone.sources.tables import read_table

# Silver caches loads uncompressed, so size partitions by message count rather than file size.
MESSAGES_PER_TASK = 20_000

_SESSION_DDL = "usuario_id string, session_id string, track string, silver_commit int"
_PACE_DDL = (
    "laps bigint, timed_laps bigint, clean_laps bigint, best_ms int, mean_ms double, "
    "stddev_ms double, load_days bigint"
)
GOLD_TABLES = {
    "laps": "lap_no int, start_time bigint, lap_ms int, is_clean boolean, tyre_set int, rain int",
    "session_pace": _PACE_DDL,
    "tyre_stints": f"tyre_set int, {_PACE_DDL}, first_lap int, last_lap int, ms_per_lap double",
}
_STORED_STATE_DDL = f"session_key string, commit_no int, {STATE_DDL}"


class GoldTables:
    """The gold tables for laps, session pace and tyre stints, each with the session's track.

    A refresh writes only changed sessions. It reads their new events and the ``lap_states`` saved
    by the previous refresh, regardless of how long a session has been running.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._files = SessionBucketedTables(spark, f"{target}/gold_sessions")
        self._commits = self._files.commits

    def read(self, name: str) -> DataFrame:
        """Read one of ``GOLD_TABLES``, with each session as of its latest refresh."""
        return self._current(name).drop("silver_commit")

    def fold(self) -> None:
        """Compact the tables into a full snapshot so that readers can skip earlier commits."""
        if self._commits.last() > self._commits.note().get("folded", 1):
            tables = {name: self._current(name) for name in GOLD_TABLES}
            with self._commits.committing() as commit:
                commit.write(sessions=self._latest(), **tables)
                commit.note["folded"] = commit.number

    def refresh(self, silver: SilverEvents) -> None:
        """Update the sessions that have new graphics or static events since the last refresh."""
        processed_commit = self._commits.note().get("silver_commit", 0)
        latest_commit = silver.last_commit()
        if processed_commit == latest_commit:
            return
        changed_sessions = checkpoint(find_changed_sessions(silver, processed_commit))
        previous_states = self._files.read_newest(
            "states", _STORED_STATE_DDL, changed_sessions
        )
        states = checkpoint(
            update_lap_states(
                previous_states, changed_sessions, silver, processed_commit
            )
        )
        laps = checkpoint(extract_laps(states))
        tables = {
            "sessions": changed_sessions,
            "laps": laps,
            "session_pace": laps.groupBy(*USER_SESSION_KEY, "track").agg(
                *_pace_aggregates()
            ),
            "tyre_stints": laps.groupBy(*USER_SESSION_KEY, "track", "tyre_set").agg(
                *_pace_aggregates(),
                F.min("lap_no").alias("first_lap"),
                F.max("lap_no").alias("last_lap"),
                regr_slope(_clean_lap_time(), "lap_no").alias("ms_per_lap"),
            ),
        }
        version_columns = {"silver_commit": lit(latest_commit)}
        with self._commits.committing() as commit:
            commit.write(
                **{name: df.withColumns(version_columns) for name, df in tables.items()}
            )
            index_columns = {
                "session_key": col("session_id"),
                "commit_no": lit(commit.number),
            }
            session_keys = changed_sessions.toDF("session_key")
            self._files.add(
                commit, session_keys, {"states": states.withColumns(index_columns)}
            )
            commit.note["silver_commit"] = latest_commit

    def _current(self, name: str) -> DataFrame:
        latest_versions = self._latest()
        df = self._since_fold(name, GOLD_TABLES[name])
        return df.join(latest_versions, latest_versions.columns, "left_semi").select(
            *df.columns
        )

    def _latest(self) -> DataFrame:
        by_session = self._since_fold("sessions").groupBy("session_id")
        return by_session.agg(F.max("silver_commit").alias("silver_commit"))

    def _since_fold(self, name: str, *columns: str) -> DataFrame:
        snapshot_commit = self._commits.note().get("folded", 1)
        return self._commits.read(
            name, ", ".join([_SESSION_DDL, *columns]), after=snapshot_commit - 1
        )


def _clean_lap_time() -> Column:
    return when(col("is_clean"), col("lap_ms"))


def _pace_aggregates() -> list[Column]:
    days = array_distinct(flatten(collect_set("days")))
    return [
        count("*").alias("laps"),
        count("lap_ms").alias("timed_laps"),
        count(_clean_lap_time()).alias("clean_laps"),
        F.min(_clean_lap_time()).alias("best_ms"),
        avg(_clean_lap_time()).alias("mean_ms"),
        stddev_samp(_clean_lap_time()).alias("stddev_ms"),
        size(days).cast("bigint").alias("load_days"),
    ]


def repartition_load(load: DataFrame, messages: int) -> DataFrame:
    """Split a load of ``messages`` rows into even, bounded partitions, at least one per core."""
    cores = load.sparkSession.sparkContext.defaultParallelism
    return load.repartition(
        max(ceil(messages / MESSAGES_PER_TASK), cores), *MESSAGE_POSITION_KEY
    )


def refresh_lake(
    messages: DataFrame, target: str, loads_per_commit: int = LOADS_PER_COMMIT
) -> GoldTables:
    """Process each new or changed daily load through bronze, silver and gold in turn.

    Bronze is partitioned by load day here so that silver reads only the current load. A load is
    complete once committed to silver, and gold catches up with silver first, so a failure between
    layers loses no data.
    """
    spark = messages.sparkSession
    schema = f"{POSITION_DDL}, broker_ts timestamp, {ENVELOPE_DDL}, payload string, load_day date"
    bronze = AppendTable(
        spark, f"{target}/bronze_loads", schema, MESSAGE_POSITION_KEY, ["load_day"]
    )
    quarantine = MessageQuarantine(spark, target)
    silver = SilverEvents(spark, target)
    gold = GoldTables(spark, target)

    gold.refresh(silver)
    for batch, load_stats in iter_pending_loads(
        messages, silver.loads(), loads_per_commit
    ):
        with staged(
            decode_messages(batch.dropDuplicates(list(MESSAGE_POSITION_KEY)))
        ) as decoded:
            readable = decoded.where(is_readable()).select("*", load_day())
            writes = [
                partial(bronze.append_missing, readable),
                partial(quarantine.add, decoded),
            ]
            run_concurrently(spark, writes)
        (message_count,) = load_stats.agg(F.sum("messages")).first()
        silver.apply(
            repartition_load(bronze.partitions_of(load_stats), message_count),
            load_stats,
        )
        gold.refresh(silver)
    return gold


def incremental_gold_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the gold race tables from each day's messages and return every session's pace."""
    messages = read_table(spark, data_dir, "topic_messages")
    return (
        refresh_lake(messages, resolve_output_dir(spark, target))
        .read("session_pace")
        .drop("track")
    )
