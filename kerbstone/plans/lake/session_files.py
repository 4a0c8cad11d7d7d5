"""Append-only tables, bucketed and indexed so that sessions can be read without a full scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from kerbstone.functions.text import empty_to_null
from kerbstone.functions.times import HOUR_MS, period_index
from kerbstone.operators.intervals import explode_intervals, merge_intervals
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.session import checkpoint
from kerbstone.sources.buckets import (
    BucketedTables,
    TableLayout,
    hash_bucket,
    write_buckets,
)
from kerbstone.sources.commits import Commit, CommitLog

# Maximum number of sessions pushed down as an IN filter; larger sets use a semi-join.
IDS_PER_FILTER = 256

_INDEX_TABLE = "session_commits"
_KEY_COLUMN = "session_key"


def session_key() -> Column:
    """Return an event's bucketing key: its session id, or its event hour if it has none.

    Without the fallback, all events outside a session would share one ever-growing key.
    """
    hour = concat_ws(" ", lit("hour"), period_index("event_time", HOUR_MS))
    return coalesce(empty_to_null("session_id"), hour).alias(_KEY_COLUMN)


class SessionLocations(NamedTuple):
    """Distinct ``sessions`` and the (commit, bucket) pairs that contain their rows."""

    sessions: DataFrame
    places: Sequence[tuple[int, int]]
    # The collected session ids, or None if there are more than ``IDS_PER_FILTER``.
    ids: Sequence[str] | None


class SessionBucketedTables:
    """Append-only tables, hash-bucketed by ``session_key`` within each commit.

    Data skipping works at three levels. An index lists the commit ranges that added rows for a
    session; within a commit only the session's bucket is read; and within a bucket Parquet
    statistics, dictionaries and Bloom filters prune the row groups of other sessions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.commits = CommitLog(spark, path)
        layout = TableLayout(f"{_KEY_COLUMN} string, first int, last int", _KEY_COLUMN)
        self._index = BucketedTables(spark, f"{path}_index", {_INDEX_TABLE: layout})

    def add(
        self, commit: Commit, sessions: DataFrame, tables: Mapping[str, DataFrame]
    ) -> None:
        """Write rows for distinct ``sessions``. A failed commit leaves only extra index entries."""
        index_slice = self._index.near(_INDEX_TABLE, sessions)
        new_ranges = sessions.withColumns(
            {"first": lit(commit.number), "last": lit(commit.number)}
        )
        commit_ranges = merge_intervals(
            union_by_name([index_slice.rows, new_ranges]), [_KEY_COLUMN]
        )
        self._index.commit({_INDEX_TABLE: index_slice.replaced_by(commit_ranges)})
        buckets = self._index.buckets
        commit.write(
            **{
                name: partial(write_buckets, df, _KEY_COLUMN, buckets)
                for name, df in tables.items()
            }
        )

    def locate(self, sessions: DataFrame) -> SessionLocations:
        """Look up the locations of ``sessions``, given as one column of distinct ids or keys."""
        sessions = sessions.toDF(_KEY_COLUMN)
        if not self.commits.last():
            return SessionLocations(sessions, [], [])
        commit_buckets = self._places(
            explode_intervals(self._runs(sessions), [_KEY_COLUMN], "commit_no")
        )
        ids = [key for (key,) in sessions.take(IDS_PER_FILTER + 1)]
        return SessionLocations(
            sessions, commit_buckets, ids if len(ids) <= IDS_PER_FILTER else None
        )

    def read(
        self, name: str, schema: str, locations: SessionLocations | None = None
    ) -> DataFrame:
        """Read a whole table, or only the rows of the sessions in ``locations``."""
        if locations is None:
            return self.commits.read(name, schema)
        df = self._read_places(name, schema, locations.places)
        if locations.ids is None:
            return lookup_join(df, locations.sessions, _KEY_COLUMN, "left_semi")
        return df.where(col(_KEY_COLUMN).isin(locations.ids))

    def read_newest(self, name: str, schema: str, sessions: DataFrame) -> DataFrame:
        """Read the rows added by each session's latest commit. The table must have ``commit_no``.

        No rows are returned for a session whose latest commit failed.
        """
        commit_ranges = self._runs(sessions.toDF(_KEY_COLUMN))
        latest_commits = checkpoint(
            commit_ranges.groupBy(_KEY_COLUMN).agg(F.max("last").alias("commit_no"))
        )
        df = self._read_places(name, schema, self._places(latest_commits))
        return df.join(latest_commits, latest_commits.columns, "left_semi")

    def _runs(self, sessions: DataFrame) -> DataFrame:
        return self._index.near(_INDEX_TABLE, sessions).rows.join(
            sessions, _KEY_COLUMN, "left_semi"
        )

    def _places(self, commits: DataFrame) -> list[tuple[int, int]]:
        commit_buckets = commits.select(
            "commit_no", hash_bucket(_KEY_COLUMN, self._index.buckets)
        )
        return list(map(tuple, commit_buckets.distinct().toLocalIterator()))

    def _read_places(
        self, name: str, schema: str, commit_buckets: Sequence[tuple[int, int]]
    ) -> DataFrame:
        parts = (
            (commit_no, f"{name}/bucket={bucket}")
            for commit_no, bucket in commit_buckets
        )
        return self.commits.read_parts(parts, schema)
