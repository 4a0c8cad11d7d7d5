"""Hash-bucketed tables, where reading or updating a key touches only its bucket.

Lookups on other columns use a secondary index, which is itself a bucketed table. Each entry maps a
*term*, the hash of a column name and value, to a bucket that contains it. A value therefore has at
most one entry per bucket regardless of row count, and a hash collision only causes an extra read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbstone.operators.rows import union_by_name
from kerbstone.session import checkpoint, run_concurrently
from kerbstone.sources.commits import CommitLog

# Session setting for the bucket count of new tables. Existing tables keep their original count.
BUCKETS_SETTING = "spark.kerbstone.buckets"
DEFAULT_BUCKETS = 16
# Expected number of distinct keys per row group, used to size the Bloom filter.
KEYS_PER_ROW_GROUP = 100_000


class SecondaryIndex(NamedTuple):
    """An index on ``column``, covering the rows that match the SQL predicate ``where``."""

    column: str
    where: str = "true"


class TableLayout(NamedTuple):
    """A table's schema, bucketing key and secondary indexes."""

    schema: str
    key: str
    indexes: Sequence[SecondaryIndex] = ()


_INDEX_LAYOUT = TableLayout("term bigint, found_in int", "term")


class TableSlice(NamedTuple):
    """All rows in the given ``buckets`` of a table, or the whole table if ``buckets`` is None."""

    rows: DataFrame
    buckets: Sequence[int] | None = None

    def replaced_by(self, rows: DataFrame) -> TableSlice:
        return TableSlice(rows, self.buckets)


def hash_bucket(key: str, buckets: int) -> Column:
    return pmod(xxhash64(key), lit(buckets)).cast("int").alias("bucket")


def write_buckets(rows: DataFrame, key: str, buckets: int, path: str) -> None:
    """Write one partition per bucket, sorted by key so that key filters skip most row groups."""
    bloom_filter_options = {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.expected.ndv#{key}": str(KEYS_PER_ROW_GROUP),
    }
    bucketed_df = rows.select("*", hash_bucket(key, buckets)).hint(
        "rebalance", "bucket"
    )
    sorted_df = bucketed_df.sortWithinPartitions("bucket", key)
    sorted_df.write.options(**bloom_filter_options).partitionBy("bucket").parquet(path)


class BucketedTables:
    """Copy-on-write tables where each commit rewrites only the buckets that changed.

    This has the effect of a dynamic partition overwrite, but is atomic across buckets and tables.
    Changed buckets are written to a new commit, whose metadata maps each bucket to the commit that
    holds its current version. Indexes are updated in the same commit as their tables.
    """

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, TableLayout]
    ) -> None:
        self.spark = spark
        self.tables = {
            **tables,
            **{_index_table_name(name): _INDEX_LAYOUT for name in tables},
        }
        self.commits = CommitLog(spark, path)

    @property
    def buckets(self) -> int:
        configured_buckets = self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        return self.commits.note().get("buckets", int(configured_buckets))

    def has(self, name: str) -> bool:
        return bool(self._homes(name))

    def read(self, name: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets, or all by default. A table is empty before its first commit."""
        bucket_commits = self._homes(name)
        bucket_ids = (
            range(len(bucket_commits))
            if buckets is None or not bucket_commits
            else buckets
        )
        parts = [
            (bucket_commits[bucket], f"{name}/bucket={bucket}") for bucket in bucket_ids
        ]
        return self.commits.read_parts(parts, self.tables[name].schema)

    def near(
        self, name: str, keys_df: DataFrame | None = None, /, **index_lookups: DataFrame
    ) -> TableSlice:
        """Read only the buckets that the keys in ``keys_df`` hash to.

        ``index_lookups`` maps indexed columns to DataFrames of values to look up, and adds the
        buckets that the index lists for them. If the index is not built yet, all buckets are read.
        """
        if unindexed_cols := set(index_lookups) - {
            index.column for index in self.tables[name].indexes
        }:
            raise ValueError(
                f"{name} has no index on {', '.join(sorted(unindexed_cols))}"
            )
        if not self.has(name) or (index_lookups and not self.is_indexed(name)):
            return TableSlice(self.read(name))
        bucket_ids = (
            set()
            if keys_df is None
            else _collect_bucket_ids(keys_df, self._bucket(name))
        )
        if index_lookups:
            terms_df = checkpoint(
                union_by_name(
                    df.select(_hash_index_term(column))
                    for column, df in index_lookups.items()
                ).distinct()
            )
            entries_df = self.near(_index_table_name(name), terms_df).rows.join(
                terms_df, "term", "left_semi"
            )
            bucket_ids |= _collect_bucket_ids(entries_df, col("found_in"))
        return TableSlice(self.read(name, sorted(bucket_ids)), sorted(bucket_ids))

    def is_indexed(self, name: str) -> bool:
        """Check that the stored index matches the layout; if not, the table's next commit builds it."""
        stored_indexes = self.commits.note().get("indexes", {}).get(name, [])
        return [SecondaryIndex(*index) for index in stored_indexes] == list(
            self.tables[name].indexes
        )

    def commit(self, parts: Mapping[str, TableSlice], **logs: DataFrame) -> None:
        """Atomically overwrite the table slices in ``parts`` and append to the unbucketed ``logs``.

        No commit is written if nothing changed.
        """
        diff_actions = [
            partial(self._changes, name, part) for name, part in parts.items()
        ]
        changes = {
            name: part
            for table_changes in run_concurrently(self.spark, diff_actions)
            for name, part in table_changes.items()
            if part.buckets
        }
        if not changes and all(df.isEmpty() for df in logs.values()):
            return
        num_buckets = self.buckets
        with self.commits.committing() as commit:
            commit.note["buckets"] = num_buckets
            commit.note.setdefault("indexes", {}).update(
                {n: self.tables[n].indexes for n in parts}
            )
            for name, part in changes.items():
                bucket_commits = commit.note.setdefault("homes", {}).setdefault(
                    name, [0] * num_buckets
                )
                for bucket in part.buckets:
                    bucket_commits[bucket] = commit.number
                logs[name] = partial(
                    write_buckets, part.rows, self.tables[name].key, num_buckets
                )
            commit.write(**logs)

    def _homes(self, name: str) -> list[int]:
        """Return the number of the commit that holds the current version of each bucket."""
        return self.commits.note().get("homes", {}).get(name, [])

    def _bucket(self, name: str) -> Column:
        return hash_bucket(self.tables[name].key, self.buckets)

    def _changes(self, name: str, part: TableSlice) -> dict[str, TableSlice]:
        """Compute the changes that ``part`` makes to a table and its index."""
        change = self._changed(name, part)
        if not self.tables[name].indexes or (
            self.is_indexed(name) and not change.buckets
        ):
            return {name: change}
        return {name: change, _index_table_name(name): self._reindexed(name, change)}

    def _changed(self, name: str, part: TableSlice) -> TableSlice:
        """Return the buckets where ``part`` differs from the stored table, with their new rows."""
        rows = part.rows.select(*StructType.fromDDL(self.tables[name].schema).names)
        if not self.has(name):
            return TableSlice(rows, range(self.buckets))
        rows = checkpoint(rows)
        bucket_col = self._bucket(name)
        buckets = _collect_bucket_ids(
            _symmetric_difference(rows, self.read(name, part.buckets)), bucket_col
        )
        if part.buckets is not None and not buckets <= set(part.buckets):
            raise ValueError(
                f"rows for {name} lie outside the buckets that they replace"
            )
        return TableSlice(rows.where(bucket_col.isin(buckets)), sorted(buckets))

    def _reindexed(self, name: str, change: TableSlice) -> TableSlice:
        """Return the updated index buckets in which ``change`` adds or removes entries."""
        index_table = _index_table_name(name)
        if not self.is_indexed(name):
            unchanged_df = self.read(
                name, sorted(set(range(self.buckets)) - set(change.buckets))
            )
            return TableSlice(
                self._entries(name, change.rows.union(unchanged_df)),
                range(self.buckets),
            )
        old_entries_df = self._entries(name, self.read(name, change.buckets))
        diff_df = checkpoint(
            _symmetric_difference(self._entries(name, change.rows), old_entries_df)
        )
        index_slice = self.near(index_table, diff_df)
        # Removed entries are in the stored index and new ones are not, so this applies both changes.
        return index_slice.replaced_by(_symmetric_difference(index_slice.rows, diff_df))

    def _entries(self, name: str, rows: DataFrame) -> DataFrame:
        terms = [
            when(
                expr(index.where) & isnotnull(index.column),
                _hash_index_term(index.column),
            )
            for index in self.tables[name].indexes
        ]
        entries_df = rows.select(explode(array(*terms)), self._bucket(name))
        return entries_df.toDF("term", "found_in").dropna().distinct()


def _index_table_name(name: str) -> str:
    return f"{name}_index"


def _hash_index_term(column: str) -> Column:
    return xxhash64(lit(column), col(column).cast("string")).alias("term")


def _collect_bucket_ids(rows: DataFrame, bucket_col: Column) -> set[int]:
    """Collect the distinct bucket IDs in ``rows``; the result is bounded by the bucket count."""
    return {bucket_id for (bucket_id,) in rows.select(bucket_col).distinct().collect()}


def _symmetric_difference(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames."""
    signed_df = left_df.withColumn("_sign", lit(1)).union(
        right_df.withColumn("_sign", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*left_df.columns).agg(
        F.sum("_sign").alias("_sign")
    )
    return net_counts_df.where("_sign <> 0").drop("_sign")
