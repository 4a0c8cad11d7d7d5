"""Register Parquet directories as tables in the Spark catalog, visible to every session.

Registrations persist if there is a metastore, and otherwise last until the application ends. All
tables are external, so replacing one never modifies its data files.
"""

from __future__ import annotations

import hashlib
import re
import threading
from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from kerbstone.functions.columns import quoted, sql_string_literal
from kerbstone.sources.filesystem import FileSystem

PARTITIONS_PER_STATEMENT = 500

# Replacing a table takes several statements, which jobs in one application must not interleave.
_replace_lock = threading.Lock()


def sanitize_catalog_name(name: str) -> str:
    """Return ``name`` if it is valid in every catalog, or a sanitized name with a hash suffix."""
    if re.fullmatch("[a-z0-9_]{1,100}", name):
        return name
    digest = hashlib.sha256(name.encode()).hexdigest()[:16]
    return f"{re.sub('[^a-z0-9_]', '_', name.lower())[:100]}_{digest}"


class Database:
    """Manages the external tables and views of a catalog database."""

    def __init__(self, spark: SparkSession, name: str = "default") -> None:
        self.spark = spark
        self.name = name

    def create(self, location: str) -> None:
        """Create the database if it does not exist. No data is stored under ``location``."""
        location_sql = sql_string_literal(
            FileSystem(self.spark, location).qualified(location)
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {location_sql}"
        )

    def full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def tables(self) -> list[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        """Read a table after refreshing the session's cached metadata and file listing."""
        self.spark.catalog.refreshTable(self.full_name(table))
        return self.spark.table(self.full_name(table))

    def publish(
        self, table: str, path: str, schema: str, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace an external table over ``path`` and recover its partitions."""
        name = self.full_name(table)
        location = FileSystem(self.spark, path).create_folder(path)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        storage_clause = (
            f"USING parquet {partition_clause} LOCATION {sql_string_literal(location)}"
        )
        with _replace_lock:
            self.withdraw(table)
            self.spark.sql(f"CREATE TABLE {name} ({schema}) {storage_clause}")
            if partition_by:
                self.spark.catalog.recoverPartitions(name)

    def publish_view(self, view: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(view)} AS {query}")

    def add_partitions(self, table: str, partitions_df: DataFrame) -> None:
        """Register a partition for each distinct row of ``partitions_df``, without listing files."""

        def format_partition_spec(partition: Row) -> str:
            values = (
                "NULL" if value is None else sql_string_literal(value)
                for value in partition
            )
            return f"PARTITION ({', '.join(map('{} = {}'.format, partitions_df.columns, values))})"

        values_df = partitions_df.select(
            *(col(name).cast("string") for name in partitions_df.columns)
        )
        clauses = map(format_partition_spec, values_df.distinct().toLocalIterator())
        while batch_sql := " ".join(islice(clauses, PARTITIONS_PER_STATEMENT)):
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} ADD IF NOT EXISTS {batch_sql}"
            )

    def withdraw(self, table: str) -> None:
        """Drop an external table or view. Raise for a managed table to avoid deleting its data."""
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{name} is a {table_type.lower()} table; choose another database"
            )
        self.spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
