"""Export the account tables from the source database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.sources.tables import table_path

# Maps each exported table to its name in the source database.
DATABASE_TABLES = {
    "app_users": "users",
    "machines": "machines",
    "auth_sessions": "sessions",
    "refresh_tokens": "refresh_tokens",
}


def build_uuid_range_predicates(num_partitions: int) -> list[str]:
    """Build predicates that split random UUID keys into even ranges, each read by an index scan."""
    bounds = [
        f"'{UUID(int=(i << 128) // num_partitions)}'" for i in range(1, num_partitions)
    ]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"id >= {low} AND id < {high}" for low, high in pairwise(bounds)
    ]
    return [f"id < {bounds[0]}", *inner_predicates, f"id >= {bounds[-1]}"]


def read_database_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str],
    num_partitions: int = 8,
) -> DataFrame:
    """Read an account table over parallel JDBC connections and apply its declared schema."""
    df = spark.read.jdbc(
        url,
        DATABASE_TABLES[name],
        predicates=build_uuid_range_predicates(num_partitions),
        properties={"fetchsize": "10000", **properties},
    )
    return df.to(StructType.fromDDL(TABLE_DDLS[name]))


def export_accounts(
    spark: SparkSession, url: str, data_dir: str, properties: Mapping[str, str]
) -> None:
    """Export the four account tables to ``data_dir``, which must not already contain them.

    The export is not transactional; ``account_constraint_audit`` reports any resulting violations.
    """
    for name in DATABASE_TABLES:
        read_database_table(spark, url, name, properties).write.parquet(
            table_path(data_dir, name)
        )
