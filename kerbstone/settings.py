"""Producer and consumer settings, validated before any data is read or written."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from kerbstone.functions.times import SECOND_MS, WINDOW_MS
from kerbstone.model.pages import BRONZE_TABLES, TOPIC_NAMES
from kerbstone.sources.bodies import BODY_FORMATS
from kerbstone.sources.topics import KAFKA_SCHEME, StartPosition

TABLE_FORMATS = ("parquet", "delta")


class SettingsError(ValueError):
    """Raised for invalid settings; lists every violation so they can be fixed in one pass."""


@dataclass(frozen=True)
class ProducerSettings:
    """Source and destination settings for the producer.

    Attributes:
        data_dir: Directory containing ``page_captures``, ``stored_files`` and ``schema_registry``.
        target: Directory for quarantined records, dead letters and streaming checkpoints.
        broker: Broker address or topic directory; defaults to ``<target>/topics``.
        topic_names: Topic name for each page kind.
        body_format: Serialization format of message bodies.
        files_per_batch: Maximum files per micro-batch when streaming; defaults to 1,000.
    """

    data_dir: str
    target: str
    broker: str = ""
    topic_names: Mapping[str, str] = field(default_factory=TOPIC_NAMES.copy)
    body_format: str = "json"
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        validate_rules(
            {
                "data_dir is required": self.data_dir.strip(),
                "target is required": self.target.strip(),
                "broker addresses must be host:port": _is_valid_location(self.broker),
                f"topic_names must name a topic for each of {', '.join(TOPIC_NAMES)}": (
                    set(self.topic_names) == set(TOPIC_NAMES)
                    and _are_valid_topic_names(self.topic_names.values())
                ),
                f"body_format must be one of {BODY_FORMATS}": self.body_format
                in BODY_FORMATS,
                "files_per_batch must be positive": _is_unset_or_positive(
                    self.files_per_batch
                ),
            }
        )

    @property
    def topics_location(self) -> str:
        return self.broker or f"{self.target}/topics"


@dataclass(frozen=True)
class ConsumerSettings:
    """Source and destination settings for the consumer.

    Attributes:
        broker: Broker address or topic directory.
        target: Directory for bronze tables, quarantined records, saved windows and checkpoints.
        topics: Topics to subscribe to; all topics if empty.
        start: Starting position when there is no checkpoint: 'earliest', 'latest' or a timestamp.
        window_seconds: Duration of an ingestion window.
        tables: Bronze table for each topic; unmapped topics use the topic name with dots replaced
            by underscores.
        registry_dir: Directory containing ``schema_registry``; if unset, all schema versions are 0.
        body_format: Serialization format of message bodies.
        table_format: Storage format of the bronze tables; 'delta' requires the Delta Lake package.
        batch_limit: Maximum micro-batch size, in messages for a broker (default ten million) or in
            files for a directory (default 1,000).
        hold_unregistered: Whether to defer JSON messages until their schema ID is registered. Avro
            messages are always deferred.
        database: Spark catalog database to register the bronze tables in; not registered if empty.
    """

    broker: str
    target: str
    topics: Sequence[str] = ()
    start: StartPosition = "earliest"
    window_seconds: int = WINDOW_MS // SECOND_MS
    tables: Mapping[str, str] = field(default_factory=BRONZE_TABLES.copy)
    registry_dir: str = ""
    body_format: str = "json"
    table_format: str = "parquet"
    batch_limit: int | None = None
    hold_unregistered: bool = False
    database: str = ""

    def __post_init__(self) -> None:
        valid_starts = (
            ("earliest", "latest")
            if self.broker.startswith(KAFKA_SCHEME)
            else ("earliest",)
        )
        validate_rules(
            {
                "broker is required": self.broker.strip(),
                "broker addresses must be host:port": _is_valid_location(self.broker),
                "target is required": self.target.strip(),
                "topics must be a list of topic names": (
                    not isinstance(self.topics, str)
                    and _are_valid_topic_names(self.topics)
                ),
                f"start must be a time with a zone or one of {valid_starts}": (
                    self.start.tzinfo
                    if isinstance(self.start, datetime)
                    else self.start in valid_starts
                ),
                "window_seconds must be positive": self.window_seconds > 0,
                f"body_format must be one of {BODY_FORMATS}": self.body_format
                in BODY_FORMATS,
                "avro bodies need a registry_dir": self.body_format != "avro"
                or self.registry_dir,
                "holding needs a registry_dir": not self.hold_unregistered
                or self.registry_dir,
                f"table_format must be one of {TABLE_FORMATS}": self.table_format
                in TABLE_FORMATS,
                "database must be a plain name": re.fullmatch(
                    "[a-z0-9_]{0,100}", self.database
                ),
                "only parquet tables are published": (
                    not self.database or self.table_format == "parquet"
                ),
                "batch_limit must be positive": _is_unset_or_positive(self.batch_limit),
            }
        )

    @property
    def window_ms(self) -> int:
        return self.window_seconds * SECOND_MS


def validate_rules(rules: Mapping[str, object]) -> None:
    """Raise ``SettingsError`` listing the message of every rule whose value is falsy."""
    if violations := [message for message, passed in rules.items() if not passed]:
        raise SettingsError("; ".join(violations))


def _is_valid_location(location: str) -> bool:
    if not location.startswith(KAFKA_SCHEME):
        return True
    addresses = location.removeprefix(KAFKA_SCHEME).split(",")
    return all(re.fullmatch(r"\S+:\d+", address) for address in addresses)


def _are_valid_topic_names(names: Iterable[str]) -> bool:
    return all(re.fullmatch(r"[A-Za-z0-9._-]{1,249}", name) for name in names)


def _is_unset_or_positive(limit: int | None) -> bool:
    return limit is None or limit > 0
