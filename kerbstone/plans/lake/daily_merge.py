"""The silver layer, updated incrementally by merging daily loads or any other message batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from kerbstone.functions.envelopes import parse_payload, payload_columns
from kerbstone.functions.json_text import variant_as_string
from kerbstone.functions.times import timestamp_to_utc_date
from kerbstone.model.keys import EVENT_KEY, MESSAGE_POSITION_KEY, USER_SESSION_KEY
from kerbstone.model.pages import PAGE_KINDS, PageField, PageKind
from kerbstone.model.schemas import ENVELOPE, ENVELOPE_DDL, POSITION_DDL
from kerbstone.operators.rows import collect_bounded, union_by_name
from kerbstone.plans.ingest.messages import (
    ARRIVAL_ORDER,
    deduplicate_readable,
    payload_keys,
)
from kerbstone.plans.lake.session_files import (
    SessionLocations,
    SessionBucketedTables,
    session_key,
)
from kerbstone.session import cached, checkpoint, resolve_output_dir
from kerbstone.sources.tables import read_table

MAX_LOAD_DAYS = 100_000
LOADS_PER_COMMIT = 7
LOADS_DDL = "load_day date, messages bigint, checksum bigint"

# ``apart`` holds the event time to distinguish events with an empty id, and is 0 otherwise.
DEDUP_KEY = (*EVENT_KEY, "apart")

_LEDGER_DDL = (
    "topic string, usuario_id string, session_id string, event_id string, apart bigint, "
    "broker_ts timestamp, partition_no int, msg_offset bigint, session_key string"
)


def load_day() -> Column:
    return timestamp_to_utc_date("broker_ts").alias("load_day")


def compute_load_stats(messages: DataFrame) -> DataFrame:
    """Return the message count and checksum per day, used to detect changed loads."""
    checksum = bit_xor(xxhash64(*MESSAGE_POSITION_KEY)).alias("checksum")
    return messages.groupBy(load_day()).agg(count("*").alias("messages"), checksum)


def iter_pending_loads(
    messages: DataFrame, applied_stats: DataFrame, loads_per_commit: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield batches of messages and load stats for new or changed days, oldest first."""
    pending_stats = checkpoint(compute_load_stats(messages).exceptAll(applied_stats))
    days: list[date] = sorted(
        r.load_day for r in collect_bounded(pending_stats, MAX_LOAD_DAYS, "days")
    )
    for offset in range(0, len(days), loads_per_commit):
        batch_days = days[offset : offset + loads_per_commit]
        start = datetime.combine(batch_days[0], time.min, UTC)
        end = datetime.combine(batch_days[-1], time.max, UTC)
        batch = messages.where(
            col("broker_ts").between(start, end) & load_day().isin(batch_days)
        )
        yield batch, pending_stats.where(col("load_day").isin(batch_days))


class SilverEvents:
    """Deduplicated, typed events under ``<target>/silver_events``, with their delivery counts.

    A narrow ledger records every message of every event. A wide row is inserted only when an event
    is new or an earlier message for it is found. Merges are therefore idempotent, order-independent
    and append-only. All tables are ``SessionBucketedTables``, and a load reads only the rows of its
    own sessions.

    Each page kind's table has that kind's fields. Payloads with any other key, and all payloads
    from other topics, are also stored as JSON in ``untyped_payload``.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.files = SessionBucketedTables(spark, f"{target}/silver_events")

    def loads(self) -> DataFrame:
        """Return the stats of all applied daily loads (see ``compute_load_stats``)."""
        return self.files.read("loads", LOADS_DDL)

    def progress(self) -> dict[str, int]:
        """Return the progress markers recorded by ``apply``."""
        return self.files.commits.note()

    def ledger(self, locations: SessionLocations | None = None) -> DataFrame:
        """Return each message's event key and arrival order, optionally for given sessions only."""
        return self.files.read("ledger", _LEDGER_DDL, locations)

    def apply(
        self, decoded: DataFrame, load_stats: DataFrame | None = None, **progress: int
    ) -> None:
        """Commit distinct, readable messages with their ``load_stats`` or ``progress`` markers."""
        has_empty_id = (col("session_id") == "") | (col("event_id") == "")
        discriminator = (
            when(has_empty_id, col("event_time")).otherwise(0).alias("apart")
        )
        columns = [
            "topic",
            *ARRIVAL_ORDER,
            *ENVELOPE,
            "payload",
            discriminator,
            load_day(),
            session_key(),
        ]
        with cached(decoded.select(*columns)) as batch:
            sessions = checkpoint(batch.select("session_key").distinct())
            locations = self.files.locate(sessions)
            existing_entries = self.ledger(locations)
            new_entries = batch.select(*existing_entries.columns)
            if locations.places:
                # Checkpoint so that the inserts and the ledger write do not each repeat the join.
                new_entries = checkpoint(
                    new_entries.join(
                        existing_entries, list(MESSAGE_POSITION_KEY), "left_anti"
                    )
                )
            inserts = checkpoint(
                union_by_name(
                    [existing_entries, new_entries.withColumn("is_new", lit(True))]
                )
                .groupBy(*DEDUP_KEY)
                .agg(
                    F.min(struct(*ARRIVAL_ORDER, "is_new")).alias("first"),
                    bool_or(isnull("is_new")).alias("was_known"),
                )
                .where("first.is_new")
                .select("topic", "first.*", "session_id", "was_known")
            )
            revised_sessions = inserts.where("was_known").select("session_id")
            inserted = batch.join(
                inserts.select(*MESSAGE_POSITION_KEY), list(MESSAGE_POSITION_KEY)
            )
            tables = {
                _table_name(kind): _parse_typed_events(inserted, kind)
                for kind in (*PAGE_KINDS, None)
            }
            with self.files.commits.committing() as commit:
                self.files.add(commit, sessions, {"ledger": new_entries, **tables})
                if load_stats is not None:
                    commit.write(loads=load_stats)
                if not revised_sessions.isEmpty():
                    commit.write(revisions=revised_sessions.distinct())
                commit.note.update(progress)

    def read(self, fields: Sequence[PageField] = ()) -> DataFrame:
        """Return each event's earliest message, with the given payload ``fields`` of any kind."""
        requested_names = {field.name for field in fields}
        frames = []
        for kind in (*PAGE_KINDS, None):
            typed_names = {field.name for field in _fields(kind)}
            df = self.inserted(kind).drop(*typed_names - requested_names)
            for field in (field for field in fields if field.name not in typed_names):
                value = parse_payload("untyped_payload", [field])[field.name]
                df = df.withColumn(
                    field.name, variant_as_string(value) if field.is_text else value
                )
            frames.append(df)
        return self._current(union_by_name(frames), _find_duplicates(self.ledger()))

    def table(
        self,
        kind: PageKind,
        locations: SessionLocations | None = None,
        duplicates: DataFrame | None = None,
    ) -> DataFrame:
        """Return the typed events of one page kind's topic, optionally for given sessions only.

        Pass those sessions' precomputed ``duplicates`` to share one ledger scan across tables.
        """
        inserted = self.files.read(_table_name(kind), _schema(kind), locations)
        duplicates = (
            self.repeats([kind], locations) if duplicates is None else duplicates
        )
        return self._current(inserted, duplicates.where(col("topic") == kind.topic))

    def repeats(
        self, kinds: Sequence[PageKind], locations: SessionLocations | None = None
    ) -> DataFrame:
        """Return events of ``kinds`` sent more than once, optionally for given sessions only."""
        return _find_duplicates(
            self.ledger(locations).where(col("topic").isin([k.topic for k in kinds]))
        )

    def last_commit(self) -> int:
        return self.files.commits.last()

    def inserted(self, kind: PageKind | None, since_commit: int = 0) -> DataFrame:
        """Return the wide rows inserted after ``since_commit``, including superseded ones."""
        return self.files.commits.read(_table_name(kind), _schema(kind), since_commit)

    def revised(self, since_commit: int) -> DataFrame:
        """Return sessions where an earlier message superseded a row after ``since_commit``."""
        return self.files.commits.read("revisions", "session_id string", since_commit)

    @staticmethod
    def _current(inserted: DataFrame, duplicates: DataFrame) -> DataFrame:
        return (
            inserted.join(duplicates, list(DEDUP_KEY), "left")
            .where(isnull("first") | (col("first") == struct(*ARRIVAL_ORDER)))
            .withColumn("last_seen", coalesce("last_seen", "broker_ts"))
            .fillna({"copies": 1})
            .drop("first", "apart", "session_key")
        )


def _find_duplicates(ledger: DataFrame) -> DataFrame:
    return (
        ledger.groupBy(*DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            F.max("broker_ts").alias("last_seen"),
            F.min(struct(*ARRIVAL_ORDER)).alias("first"),
        )
        .where("copies > 1")
    )


def _schema(kind: PageKind | None) -> str:
    field_ddls = [
        f"{field.name} {field.data_type.simpleString()}" for field in _fields(kind)
    ]
    common_ddl = (
        "broker_ts timestamp, apart bigint, load_day date, untyped_payload string"
    )
    return ", ".join(
        [POSITION_DDL, ENVELOPE_DDL, "session_key string", common_ddl, *field_ddls]
    )


def _table_name(kind: PageKind | None) -> str:
    return kind.table if kind else "other_topics"


def _fields(kind: PageKind | None) -> Sequence[PageField]:
    return kind.fields if kind else ()


def _parse_typed_events(messages: DataFrame, kind: PageKind | None) -> DataFrame:
    if kind is None:
        untyped_messages = messages.where(
            ~col("topic").isin([kind.topic for kind in PAGE_KINDS])
        )
        return untyped_messages.withColumnRenamed("payload", "untyped_payload")
    expected_keys = split(lit(" ".join(field.name for field in kind.fields)), " ")
    has_extra_keys = size(array_except(payload_keys(), expected_keys)) > 0
    return (
        messages.where(col("topic") == kind.topic)
        .withColumn("untyped_payload", when(has_extra_keys, col("payload")))
        .withColumn("payload", parse_payload("payload", kind.fields))
        .select("*", *payload_columns("payload", kind.fields))
        .drop("payload")
    )


def merge_pending_days(
    messages: DataFrame, silver: SilverEvents, loads_per_commit: int = LOADS_PER_COMMIT
) -> None:
    """Merge every daily load that is new or has late-arriving messages, regardless of its age.

    A *load* is the set of messages the broker received on one UTC day. A backlog is committed
    several loads at a time to reduce the number of files.
    """
    for batch, load_stats in iter_pending_loads(
        messages, silver.loads(), loads_per_commit
    ):
        silver.apply(deduplicate_readable(batch), load_stats)


def bronze_to_silver_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each day's messages into the typed silver tables, inserting only new events."""
    silver = SilverEvents(spark, resolve_output_dir(spark, target))
    merge_pending_days(read_table(spark, data_dir, "topic_messages"), silver)
    aliases = {
        "SpeedKmh": "speed_kmh",
        "CompletedLaps": "completed_laps",
        "Track": "track",
    }
    fields = [
        field for kind in PAGE_KINDS for field in kind.fields if field.name in aliases
    ]
    columns = [
        *MESSAGE_POSITION_KEY,
        *USER_SESSION_KEY,
        "event_id",
        "event_time",
        "copies",
        "last_seen",
        *aliases,
    ]
    return silver.read(fields).select(*columns).withColumnsRenamed(aliases)
