"""Bucketed storage for the current state of the account tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.session import resolve_output_dir
from kerbstone.sources.buckets import (
    BucketedTables,
    SecondaryIndex,
    TableLayout,
    TableSlice,
)
from kerbstone.sources.tables import read_table

# Each table's unique lookup key, which is also its bucketing key.
UNIQUE_KEYS = {
    "app_users": "email",
    "machines": "machine_uid",
    "auth_sessions": "id",
    "refresh_tokens": "token_hash",
}
ACCOUNT_TABLES = tuple(UNIQUE_KEYS)

# Requests never update revoked rows, so only active rows are indexed. Index size then scales with
# the number of logged-in users rather than with history.
ACTIVE_PREDICATE = "revoked_at IS NULL"
INDEXES = {
    "app_users": [],
    "machines": [SecondaryIndex("id")],
    "auth_sessions": [
        SecondaryIndex("user_id", ACTIVE_PREDICATE),
        SecondaryIndex("machine_id", ACTIVE_PREDICATE),
    ],
    "refresh_tokens": [SecondaryIndex("session_id", ACTIVE_PREDICATE)],
}

_DECISIONS_DDL = "request_id bigint, requested_at timestamp, endpoint string, outcome string, user_id string"


class AccountStore:
    """Account tables layered over the read-only export in ``data_dir``.

    A job atomically commits all tables it changes, along with the request outcomes (``decisions``)
    that caused the changes. A table's first commit hash-buckets it by its unique key and builds its
    ``INDEXES``. After that, lookups read only the matching buckets, and commits rewrite only the
    buckets with changed rows.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, target: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        layouts = {
            name: TableLayout(TABLE_DDLS[name], key, INDEXES[name])
            for name, key in UNIQUE_KEYS.items()
        }
        self._tables = BucketedTables(
            spark, f"{resolve_output_dir(spark, target)}/accounts", layouts
        )

    def table(self, name: str) -> DataFrame:
        if self._tables.has(name):
            return self._tables.read(name)
        return read_table(self.spark, self.data_dir, name)

    def near(
        self, name: str, keys: DataFrame | None = None, /, **index_keys: DataFrame
    ) -> TableSlice:
        """Return a table slice that includes every row matching the unique keys in ``keys``.

        Keyword arguments such as ``user_id=logins`` also include rows found by that secondary index.
        """
        if self._tables.has(name):
            return self._tables.near(name, keys, **index_keys)
        return TableSlice(self.table(name))

    def find(self, name: str, value: Column) -> DataFrame:
        """Return the rows whose unique key equals the constant ``value``."""
        key = UNIQUE_KEYS[name]
        key_df = self.spark.range(1, numPartitions=1).select(value.alias(key))
        return self.near(name, key_df).rows.where(col(key) == value)

    def adopt(self, *names: str) -> None:
        """Bucket and index the given tables if needed, without changing their data."""
        indexed_tables = [
            name
            for name in names
            if self._tables.has(name) and self._tables.is_indexed(name)
        ]
        self.commit(
            **{name: self.table(name) for name in names if name not in indexed_tables}
        )

    def decisions(self) -> DataFrame:
        """Return every request processed by a committed job, with its outcome and user, if known."""
        return self._tables.commits.read("decisions", _DECISIONS_DDL)

    def pending_requests(self) -> DataFrame:
        """Return the logged requests not yet processed by a committed job."""
        request_log = read_table(self.spark, self.data_dir, "auth_requests")
        return request_log.join(self.decisions(), "request_id", "left_anti")

    def commit(
        self, decisions: DataFrame | None = None, **tables: DataFrame | TableSlice
    ) -> None:
        """Commit full tables or slices, and ``decisions``, keeping only their schema columns."""
        slices = {
            name: table if isinstance(table, TableSlice) else TableSlice(table)
            for name, table in tables.items()
        }
        decision_columns = StructType.fromDDL(_DECISIONS_DDL).names
        logs = (
            {}
            if decisions is None
            else {"decisions": decisions.select(*decision_columns)}
        )
        self._tables.commit(slices, **logs)
