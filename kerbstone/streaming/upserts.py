"""A keyed Parquet table that is updated by streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbstone.operators.rows import last_per_key, union_by_name
from kerbstone.sources.filesystem import FileSystem, literal_path
from kerbstone.sources.sinks import COMMIT_MARKER, create_empty_df
from kerbstone.sources.small_files import create_append_writer

BATCHES_PER_FOLD = 20


class UpsertTable:
    """A merge-on-read table of the last row per key by ``order`` (default: the latest batch).

    Each batch writes only its changed rows. Every 20th batch also compacts the previous 19, every
    400th the previous 19 compacted directories, and so on. A row is therefore rewritten only a
    logarithmic number of times, and a read merges at most 19 directories per level.

    Repeated compaction gains nothing when new keys keep arriving and old ones rarely change. Set
    ``fold_levels`` to cap the number of compaction levels, regardless of the history's length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = ("batch_id",),
        fold_levels: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.order = order
        self.fold_levels = fold_levels
        self._schema = f"{schema}, batch_id bigint"
        self._files = FileSystem(spark, path)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write a batch's changed rows. Rows from a replayed batch are deduplicated on read."""
        df = changes.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if (span := self._span(batch_id)) > 1:
            previous = self._stored(batch_id - 1, first=batch_id + 1 - span)
            df = last_per_key(union_by_name([df, previous]), self.key, self.order)
        create_append_writer(df).parquet(self._folder(batch_id))
        self._files.mark(f"{self._folder(batch_id)}/{COMMIT_MARKER}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Return a snapshot as of ``batch_id`` (default: the last committed batch)."""
        stored = self._stored(self._last_batch() if batch_id is None else batch_id)
        snapshot = last_per_key(stored, self.key, self.order)
        return snapshot.select(*stored.drop("batch_id").columns)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id:012d}"

    def _last_batch(self) -> int:
        return (
            self._files.count_numbered(lambda n: f"{self._folder(n)}/{COMMIT_MARKER}")
            - 1
        )

    def _stored(self, last: int, first: int = 0) -> DataFrame:
        paths = []
        while last >= first:
            paths.append(literal_path(self._folder(last)))
            last -= self._span(last)
        if not paths:
            return create_empty_df(self.spark, self._schema)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's directory, including itself."""
        level = 0
        while (
            level != self.fold_levels
            and (batch_id + 1) % BATCHES_PER_FOLD ** (level + 1) == 0
        ):
            level += 1
        return BATCHES_PER_FOLD**level
