"""Idempotent output tables that are safe under reruns and replayed micro-batches.

These sinks never overwrite or delete data, so a job that fails at any point leaves existing data
intact. Each table supports only one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from heapq import nlargest
from itertools import accumulate, islice, pairwise
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructType

from kerbstone.functions.columns import ColumnOrName, quoted
from kerbstone.operators.rows import union_by_name
from kerbstone.session import run_concurrently
from kerbstone.sources.filesystem import (
    DIGEST_PREFIX,
    FileSystem,
    is_valid_partition_value,
    folder_name,
    encode_partition_value,
    literal_path,
)
from kerbstone.sources.small_files import create_append_writer, write_partitions

# Per-scan limits on the number of partitions read and the number of key ranges in the filter.
PARTITIONS_PER_SCAN = 10_000
MAX_RANGES_PER_SCAN = 32
# Offsets advance independently for each value of these key columns, so each gets its own range.
SEQUENCE_SCOPE_COLUMNS = ("topic", "partition_no")
COMMIT_MARKER = "_COMMITTED"

# Exception types that a failed write can raise in Python.
WRITE_ERRORS = (PySparkException, Py4JJavaError, OSError)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_struct = lit(None).cast(StructType.fromDDL(schema))
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def create_partitioned_writer(df: DataFrame, columns: Sequence[str]) -> DataFrameWriter:
    """Create a writer that emits one file per partition but splits skewed partitions across tasks."""
    return create_append_writer(
        df.hint("rebalance", *columns) if columns else df
    ).partitionBy(*columns)


def restore_partition_values(df: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Replace digests in the string partition columns ``texts`` with their original values."""
    for name in texts:
        full_value_col = f"{name}_in_full"
        df = df.withColumn(name, coalesce(full_value_col, name)).drop(full_value_col)
    return df


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one row per ``key``.

    Duplicates of a row must have the same ``partition_by`` values. New rows then only need to be
    deduplicated against their own partitions, so the cost of an append is independent of table size.
    Within those partitions, files are skipped unless their range of the last key column overlaps
    that of the new rows, so the last key column should be the one that increases over time.

    A string partition value that is not a valid directory name is replaced by its digest. The
    original is kept in the data files as ``<column>_in_full`` and restored on read.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    table_format: str = "parquet"
    # Whether a single append may write thousands of partitions, e.g. one per user or per hour.
    many_partitions: bool = False

    def read(self) -> DataFrame:
        """Read the whole table; filters and joins on partition columns still prune partitions."""
        stored_df = self.stored(FileSystem(self.spark, self.path).existing([self.path]))
        if not self._texts:
            return stored_df
        unhashed_df = stored_df.where(f"NOT {self._has_digest}").drop(*self._in_full)
        return unhashed_df.unionByName(
            restore_partition_values(stored_df.where(self._has_digest), self._texts)
        )

    def restoring_query(self, table_name: str) -> str:
        """Build the SQL equivalent of ``read`` for a table that has the ``stored_schema``."""
        names = self._columns.names
        restored_exprs = (
            f"coalesce({n}_in_full, {n})" if n in self._texts else quoted(n)
            for n in names
        )
        return (
            f"SELECT {', '.join(map(quoted, names))} FROM {table_name} WHERE NOT {self._has_digest}"
            f" UNION ALL SELECT {', '.join(restored_exprs)} FROM {table_name} WHERE {self._has_digest}"
        )

    def partitions_of(self, df: DataFrame, rising: str | None = None) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` touches.

        If ``rising`` names a column, limit the result to roughly that column's range in ``df``.
        """
        scans = self._scans(df, self.partition_by, rising or lit(0))
        existing_dfs = (
            scan.where(_build_range_filter(rising, ranges)) if rising else scan
            for scan, ranges in scans
        )
        return union_by_name([create_empty_df(self.spark, self.schema), *existing_dfs])

    def missing(
        self,
        df: DataFrame,
        key: Sequence[str] | None = None,
        within: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` (default: the table key) is not in the table.

        If duplicates share only a prefix of the partition columns, pass that prefix as ``within``.
        """
        key = list(key or self.key)
        key_dfs = self._keys_near(df, key, within or self.partition_by)
        return (
            df.join(union_by_name(key_dfs).distinct(), key, "left_anti")
            if key_dfs
            else df
        )

    def keys_near(self, df: DataFrame) -> DataFrame:
        """Return the distinct existing keys that ``missing`` anti-joins ``df`` against."""
        key_dfs = self._keys_near(df, list(self.key), self.partition_by)
        return union_by_name(
            [create_empty_df(self.spark, self.schema).select(*self.key), *key_dfs]
        ).distinct()

    def append_missing(self, df: DataFrame) -> None:
        """Append the rows that are not in the table yet; ``df`` must not contain duplicate keys."""
        self.append(self.missing(df))

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""
        encoded_df = self.as_stored(df.select(*map(quoted, self._columns.names)))
        if self.many_partitions:
            columns = self.partition_by
            sorted_df = encoded_df.hint("rebalance", *columns).sortWithinPartitions(
                *columns
            )
            write_partitions(sorted_df, self.path, columns, self.table_format)
        else:
            create_partitioned_writer(encoded_df, self.partition_by).save(
                self.path, self.table_format
            )

    def stored(self, directories: Sequence[str]) -> DataFrame:
        """Read the given directories as stored, leaving digests in the partition columns."""
        if not directories:
            return create_empty_df(self.spark, self.stored_schema)
        reader = self.spark.read.format(self.table_format)
        if self.table_format == "delta":
            return reader.load(self.path)
        reader = reader.schema(self.stored_schema).option("basePath", self.path)
        return reader.load([literal_path(directory) for directory in directories])

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Encode the partition values of ``df`` to match the format that ``stored`` returns."""
        for name in self._texts:
            full_value = when(~is_valid_partition_value(name), col(name))
            df = df.withColumns(
                {f"{name}_in_full": full_value, name: encode_partition_value(name)}
            )
        return df

    @cached_property
    def stored_schema(self) -> str:
        return ", ".join([self.schema, *(f"{name} string" for name in self._in_full)])

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _texts(self) -> list[str]:
        return [
            n for n in self.partition_by if self._columns[n].dataType == StringType()
        ]

    @cached_property
    def _in_full(self) -> list[str]:
        return [f"{name}_in_full" for name in self._texts]

    @cached_property
    def _has_digest(self) -> str:
        """SQL predicate for digest partitions, read separately as Spark cannot prune on restored values."""
        predicate = " OR ".join(
            f"startswith({name}, '{DIGEST_PREFIX}')" for name in self._texts
        )
        return f"coalesce({predicate}, false)"

    def _keys_near(
        self, df: DataFrame, key: list[str], partition_cols: Sequence[str]
    ) -> list[DataFrame]:
        scope_cols = [name for name in key if name in SEQUENCE_SCOPE_COLUMNS]
        scans = self._scans(df.dropna(subset=key), partition_cols, key[-1], scope_cols)
        return [
            scan.where(_build_range_filter(key[-1], ranges)).select(*key)
            for scan, ranges in scans
        ]

    def _scans(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        rising: ColumnOrName,
        apart: Sequence[str] = (),
    ) -> Iterator[tuple[DataFrame, list[tuple]]]:
        """Yield the existing partitions that ``df`` touches, in chunks.

        Each chunk comes with the (min, max) ranges of ``rising`` in ``df``, grouped by the
        partition columns and the ``apart`` columns.
        """
        fs = FileSystem(self.spark, self.path)
        if not fs.exists(self.path):
            return
        # Cast to string in Spark, since bad clocks produce years outside Python's date range.
        values = [
            encode_partition_value(name) if name in self._texts else col(name)
            for name in partition_cols
        ]
        string_values = [
            value.cast("string").alias(name)
            for name, value in zip(partition_cols, values)
        ]
        ranges_df = df.groupBy(*string_values, *apart).agg(
            F.min(rising).alias("_low"), F.max(rising)
        )
        partitions = ranges_df.dropna(subset="_low").toLocalIterator()
        while chunk := list(islice(partitions, PARTITIONS_PER_SCAN)):
            candidate_dirs = (
                self._folder(partition, partition_cols) for partition in chunk
            )
            if existing_dirs := fs.existing_below(self.path, candidate_dirs):
                existing_df = restore_partition_values(
                    self.stored(existing_dirs), self._texts
                )
                yield existing_df, [partition[-2:] for partition in chunk]

    def _folder(self, partition: Row, partition_cols: Sequence[str]) -> str:
        """Return a partition's directory, or the table root for Delta, which finds files via its log."""
        partition_cols = () if self.table_format == "delta" else partition_cols
        return "/".join(
            [
                self.path,
                *(f"{name}={folder_name(partition[name])}" for name in partition_cols),
            ]
        )


def _build_range_filter(column: str, ranges: Sequence[tuple]) -> Column:
    """Build a filter that covers all ``ranges``, merging neighbours if there are too many.

    For integer ranges, merging preserves the widest gaps.
    """
    lows, highs = zip(*sorted(ranges))
    running_max = list(accumulate(highs, max))
    gap_indices = [i for i in range(1, len(lows)) if lows[i] > running_max[i - 1]]
    if isinstance(lows[0], int):
        gap_indices = sorted(
            nlargest(
                MAX_RANGES_PER_SCAN - 1,
                gap_indices,
                key=lambda i: lows[i] - running_max[i - 1],
            )
        )
    split_points = [
        0,
        *gap_indices[:: len(gap_indices) // MAX_RANGES_PER_SCAN + 1],
        len(lows),
    ]
    bounds = (
        (lows[start], running_max[end - 1]) for start, end in pairwise(split_points)
    )
    return reduce(or_, (col(column).between(low, high) for low, high in bounds))


class SnapshotStore:
    """Versioned snapshots of named tables, with atomic multi-table commits.

    Each commit writes a new numbered directory and adds the commit marker last. Readers ignore
    directories without a marker.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def commit(self, /, **tables: DataFrame | Callable[[str], None]) -> None:
        """Atomically replace tables, each given as a DataFrame or a function that writes to a path."""
        existing_versions = [
            int(name) for name in self._files.names(self.path) if name.isdigit()
        ]
        version_dir = f"{self.path}/{max(existing_versions, default=0) + 1:010d}"
        writers = {
            n: t.write.parquet if isinstance(t, DataFrame) else t
            for n, t in tables.items()
        }
        run_concurrently(
            self.spark,
            [partial(write, f"{version_dir}/{n}") for n, write in writers.items()],
        )
        self._files.mark(f"{version_dir}/{COMMIT_MARKER}")

    def history(self) -> dict[str, list[str]]:
        """Return the directories of each table's committed versions, oldest first."""
        entries = self._files.nested_names(self.path)
        committed_versions = {
            version for version, name in entries if name == COMMIT_MARKER
        }
        dirs_by_table = defaultdict(list)
        for version, name in entries:
            if version in committed_versions and name != COMMIT_MARKER:
                dirs_by_table[name].append(f"{self.path}/{version}/{name}")
        return dict(dirs_by_table)

    def versions(self, name: str) -> list[str]:
        return self.history().get(name, [])

    def load(self, version_dirs: Sequence[str], schema: str) -> DataFrame:
        """Read the union of the given directories, as returned by ``versions``."""
        if not version_dirs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(literal_path, version_dirs))

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table's latest version, or an empty DataFrame if it has never been committed."""
        return self.load(self.versions(name)[-1:], schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Commit a single table and read it back from storage."""
        self.commit(**{name: df})
        return self.read(name, df.schema.toDDL())
