"""Audit reports for the windows that the consumer has written.

Every batch commits one report per window. To count a replayed message only once, a ledger tracks
the reported offsets as merged intervals per topic partition and offset block. Each commit carries
forward only the active blocks; inactive ones move to an archive, which is read only when old
offsets are redelivered. This keeps the cost of a batch independent of the size of the history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftright
from pyspark.sql.types import StructType

from kerbstone.model.keys import MESSAGE_POSITION_KEY
from kerbstone.operators.intervals import (
    collapse_to_intervals,
    explode_intervals,
    merge_intervals,
)
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.bronze import BRONZE_DDL
from kerbstone.plans.ingest.windows import WINDOW_KEY, schema_versions
from kerbstone.session import cached, checkpoint
from kerbstone.sources.commits import CommitLog
from kerbstone.sources.sinks import AppendTable, create_empty_df

log = logging.getLogger(__name__)

# A block spans 2^16 offsets, which caps its interval count regardless of gaps in the topic.
BLOCK_BITS = 16

_PARTITION_KEY = ["topic", "partition_no"]
_BLOCK_KEY = [*_PARTITION_KEY, "block"]
_INTERVAL_DDL = (
    "topic string, partition_no int, first bigint, last bigint, block bigint"
)
_REPORT_DDL = (
    "topic string, usuario_id string, session_id string, start_ms bigint, end_ms bigint, "
    "bronze_table string, batch bigint, records bigint, columns int, schema_versions array<int>, "
    "first_offset bigint, last_offset bigint"
)


class WriteReports:
    """Reports stored under ``<target>/write_reports``, in batches numbered from 1."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.spark = spark
        self._commits = CommitLog(spark, f"{target}/write_reports/batches")
        self._archive = AppendTable(
            spark,
            f"{target}/write_reports/archive",
            _INTERVAL_DDL,
            _BLOCK_KEY,
            ["block"],
        )

    def last_batch(self) -> int:
        return self._commits.last()

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return the report for each window and ``batch``.

        A report has the table, new record count, column count, schema versions and offset range.
        """
        return self._commits.read("windows", _REPORT_DDL, after, until)

    def messages(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return the broker positions of the messages reported in the given batch range."""
        intervals = self._commits.read("offsets", _INTERVAL_DDL, after, until)
        return explode_intervals(intervals, _PARTITION_KEY, "msg_offset")

    def ledger(self) -> DataFrame:
        """Return all reported offsets as ``first`` to ``last`` intervals, split by ``block``."""
        return merge_intervals(
            union_by_name([self._carried(), self._archive.read()]), _BLOCK_KEY
        )

    def add(self, landed: DataFrame) -> None:
        """Commit reports for rows written to bronze, skipping those already reported.

        ``landed`` must be staged, deduplicated and assigned to windows.
        """
        landed = landed.withColumn("block", shiftright("msg_offset", BLOCK_BITS))
        offset_bounds = F.min("msg_offset").alias("low"), F.max("msg_offset").alias(
            "high"
        )
        with cached(landed.groupBy(*_BLOCK_KEY).agg(*offset_bounds)) as batch_blocks:
            reported_intervals = self._intervals_in_use(batch_blocks)
            overlaps = reported_intervals.join(batch_blocks, _BLOCK_KEY).selectExpr(
                *_PARTITION_KEY,
                "greatest(first, low) AS first",
                "least(last, high) AS last",
            )
            reported_offsets = explode_intervals(overlaps, _PARTITION_KEY, "msg_offset")
            new_rows = landed.join(
                reported_offsets, list(MESSAGE_POSITION_KEY), "left_anti"
            )
            new_intervals = checkpoint(
                collapse_to_intervals(new_rows, _BLOCK_KEY, "msg_offset")
            )
            with self._commits.committing() as commit:
                windows = _summarise_windows(new_rows, commit.number)
                commit.write(
                    windows=windows,
                    offsets=new_intervals,
                    ledger=merge_intervals(
                        union_by_name([reported_intervals, new_intervals]), _BLOCK_KEY
                    ),
                )
            if log.isEnabledFor(logging.INFO):
                for window in windows.toLocalIterator():
                    log.info("wrote window %s", window.asDict())

    def _carried(self) -> DataFrame:
        return self._commits.read_parts([(self.last_batch(), "ledger")], _INTERVAL_DDL)

    def _intervals_in_use(self, batch_blocks: DataFrame) -> DataFrame:
        """Return the intervals of the active blocks and archive the rest.

        The active blocks are ``batch_blocks`` and each partition's latest block. Only committed
        intervals are archived, so this is safe to retry.
        """
        if not self.last_batch():
            return create_empty_df(self.spark, _INTERVAL_DDL)
        last_ledger = self._carried()
        latest_blocks = (
            union_by_name([last_ledger, batch_blocks])
            .groupBy(*_PARTITION_KEY)
            .agg(F.max("block").alias("block"))
        )
        active_blocks = latest_blocks.union(batch_blocks.select(*_BLOCK_KEY))
        self._archive.append(
            lookup_join(last_ledger, active_blocks, _BLOCK_KEY, "left_anti")
        )
        active_intervals = lookup_join(
            last_ledger, active_blocks, _BLOCK_KEY, "left_semi"
        )
        archived = self._archive.partitions_of(
            batch_blocks.join(last_ledger, _BLOCK_KEY, "left_anti")
        )
        return union_by_name(
            [active_intervals, archived.join(batch_blocks, _BLOCK_KEY, "left_semi")]
        )


def _summarise_windows(landed: DataFrame, batch: int) -> DataFrame:
    return landed.groupBy(*WINDOW_KEY, "bronze_table").agg(
        lit(batch).cast("bigint").alias("batch"),
        count("*").alias("records"),
        lit(len(StructType.fromDDL(BRONZE_DDL))).alias("columns"),
        schema_versions(),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
