"""Register bronze tables in the Spark catalog and query them by driver or driving session."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from kerbstone.model.keys import USER_SESSION_KEY
from kerbstone.operators.joins import broadcasts_needed
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.bronze import BRONZE_DDL, BronzeStore
from kerbstone.plans.ingest.windows import PARTITION_COLUMNS
from kerbstone.session import checkpoint
from kerbstone.sources.catalog import Database, sanitize_catalog_name
from kerbstone.sources.filesystem import encode_partition_value, encode_table_dir_name
from kerbstone.sources.sinks import (
    AppendTable,
    create_empty_df,
    restore_partition_values,
)
from kerbstone.sources.topics import collect_topic_names


class BronzeViews:
    """Exposes each bronze table as the view ``<database>.<table>``.

    Each view is backed by the external table ``<database>_files.<table>``, where ids that are not
    valid directory names appear as their hash. Filters and joins on user and session prune the
    partitions of both. As with any table, a Spark session that has already read a partition needs
    ``REFRESH TABLE`` to see files added to it; new partitions are visible immediately.
    """

    def __init__(self, spark: SparkSession, database: str = "bronze") -> None:
        self.spark = spark
        self.views = Database(spark, database)
        self.files = Database(spark, f"{database}_files")

    def publish(self, bronze: BronzeStore) -> None:
        """Register all tables of a store, replacing anything previously published here."""
        for database in (self.views, self.files):
            database.create(f"{bronze.path}_names")
        tables = {
            sanitize_catalog_name(dir_name): table
            for dir_name, table in bronze.tables().items()
        }
        for name in set(self.files.tables()) - set(tables):
            self.views.withdraw(name)
            self.files.withdraw(name)
        for name, table in tables.items():
            self._publish_table(name, table)

    def extend(self, bronze: BronzeStore, written_rows: DataFrame) -> None:
        """Register the tables and partitions that the given windowed rows were just written to."""
        registered_tables = self.files.tables()
        for bronze_name in collect_topic_names(written_rows, "bronze_table"):
            name = sanitize_catalog_name(encode_table_dir_name(bronze_name))
            table = bronze.table(bronze_name)
            if name in registered_tables:
                table_rows = table.as_stored(
                    written_rows.where(col("bronze_table") == bronze_name)
                )
                self.files.add_partitions(name, table_rows.select(*PARTITION_COLUMNS))
            else:
                self._publish_table(name, table)

    def select(
        self, usuario_id: str | None = None, session_id: str | None = None
    ) -> DataFrame:
        """Return the rows filtered by driver, driving session, or both."""
        ids = zip(USER_SESSION_KEY, (usuario_id, session_id))
        if not (
            filters := {name: lit(value) for name, value in ids if value is not None}
        ):
            raise ValueError("name a driver or a session")

        def apply_filters(df: DataFrame) -> DataFrame:
            for name, value in filters.items():
                in_partition = col(name) == encode_partition_value(value)
                df = df.where(
                    in_partition & (coalesce(f"{name}_in_full", name) == value)
                )
            return df

        return self._fetch(apply_filters)

    def of_drivers(self, drivers: DataFrame) -> DataFrame:
        """Return the rows for every distinct ``usuario_id`` in ``drivers``.

        Dynamic partition pruning only applies when the other side of the join is broadcast, so the
        ids are split into enough buckets to keep each broadcast within its size limit.
        """
        driver_ids = drivers.select(
            encode_partition_value("usuario_id"), "usuario_id"
        ).toDF("folder", "driver")
        driver_ids = checkpoint(driver_ids.dropna().distinct())
        num_buckets = max(driver_ids.agg(broadcasts_needed()).first()[0], 1)
        bucket_id = pmod(xxhash64("driver"), lit(num_buckets))
        buckets = [
            broadcast(driver_ids.where(bucket_id == i)) for i in range(num_buckets)
        ]
        join_condition = expr(
            "usuario_id = folder AND coalesce(usuario_id_in_full, folder) = driver"
        )
        return self._fetch(
            lambda df: union_by_name(
                df.join(b, join_condition, "left_semi") for b in buckets
            )
        )

    def _fetch(self, filter_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        table_dfs = map(self.files.read, self.files.tables())
        filtered_dfs = (
            restore_partition_values(filter_rows(df), USER_SESSION_KEY)
            for df in table_dfs
        )
        return union_by_name([create_empty_df(self.spark, BRONZE_DDL), *filtered_dfs])

    def _publish_table(self, name: str, table: AppendTable) -> None:
        self.files.publish(name, table.path, table.stored_schema, PARTITION_COLUMNS)
        self.views.publish_view(name, table.restoring_query(self.files.full_name(name)))
