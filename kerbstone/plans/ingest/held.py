"""Park raw messages until their schema is registered."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.sources.filesystem import FileSystem
from kerbstone.sources.sinks import AppendTable

UNKNOWN_SCHEMA = "unknown_schema"


class ParkedMessages:
    """Messages stored under ``<target>/held``, partitioned by schema id.

    A marker file per schema id records that its messages have been released.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = f"{TABLE_DDLS['topic_messages']}, reason string, schema_id bigint"
        self.table = AppendTable(
            spark,
            f"{target}/held/messages",
            schema,
            MESSAGE_POSITION_KEY,
            ["schema_id"],
        )
        self._markers = f"{target}/held/released"
        self._files = FileSystem(spark, target)

    def add(self, decoded: DataFrame) -> None:
        self.table.append_missing(decoded.where(col("reason") == UNKNOWN_SCHEMA))

    def pending(self) -> DataFrame:
        """Return the messages that have not been released yet."""
        return self.table.read().where(~col("schema_id").isin(self._released()))

    def waiting_for(self, schema_ids: Iterable[int]) -> list[int]:
        """Return the subset of ``schema_ids`` that have pending messages."""
        partition_dirs = set(self._files.names(self.table.path))
        return sorted(
            {i for i in schema_ids if f"schema_id={i}" in partition_dirs}
            - self._released()
        )

    def messages(self, schema_ids: Sequence[int]) -> DataFrame:
        parked = self.table.read().where(col("schema_id").isin(schema_ids))
        return parked.drop("reason", "schema_id")

    def mark_released(self, schema_ids: Sequence[int]) -> None:
        for schema_id in schema_ids:
            self._files.mark(f"{self._markers}/{schema_id}")

    def _released(self) -> set[int]:
        return set(map(int, self._files.names(self._markers)))
