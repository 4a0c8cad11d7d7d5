"""Parse user files, which list a machine's cached users and identify the active one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from kerbstone.functions.columns import pushdown_barrier, null_as_false
from kerbstone.functions.json_text import (
    unwrap_document,
    is_optional_string,
    parse_document,
)
from kerbstone.functions.text import empty_to_null, null_to_empty
from kerbstone.functions.times import parse_iso
from kerbstone.operators.rows import repartition_if_few_splits
from kerbstone.sources.tables import read_table

READING_ORDER = ("read_at", "file_id")
USER_DETAIL_COLUMNS = ("email", "display_name", "created_at")

_USER_FILE_DDL = (
    "users array<struct<id variant, email variant, display_name variant, created_at string>>, "
    "active_user_id variant"
)


def filter_user_files(stored_files: DataFrame) -> DataFrame:
    return stored_files.where(col("file_kind") == "user_cache")


def _is_valid_user(entry: Column) -> Column:
    has_valid_fields = (
        entry["created_at"].isNull() | parse_iso(entry["created_at"]).isNotNull()
    )
    for field_name in ("id", "email", "display_name"):
        has_valid_fields &= is_optional_string(entry[field_name])
    return entry.isNotNull() & has_valid_fields


def _parse_user(entry: Column) -> Column:
    return struct(
        null_to_empty(entry["id"].cast("string")).alias("user_id"),
        null_to_empty(entry["email"].cast("string")).alias("email"),
        null_to_empty(entry["display_name"].cast("string")).alias("display_name"),
        parse_iso(entry["created_at"]).alias("created_at"),
    )


def parse_user_files(stored_files: DataFrame) -> DataFrame:
    """Parse each user-file reading, treating a missing or empty file as an empty cache.

    Adds ``is_readable``, ``users``, ``active_user_id`` ('' if none) and ``active_user`` (the first
    entry with that ID, or null). The last three are only meaningful when ``is_readable`` is true.
    """
    json_text = coalesce(empty_to_null("file_text"), lit("{}"))
    cache = col("cache")
    entries = coalesce(cache["users"], array())
    active_entries = F.filter(
        "users", lambda user: user["user_id"] == col("active_user_id")
    )
    return (
        filter_user_files(stored_files)
        .withColumn(
            "parsed", pushdown_barrier(parse_document(json_text, _USER_FILE_DDL))
        )
        .withColumn("cache", unwrap_document(col("parsed")))
        .withColumns(
            {
                "is_readable": null_as_false(
                    cache.isNotNull()
                    & is_optional_string(cache["active_user_id"])
                    & forall(entries, _is_valid_user)
                ),
                "users": transform(entries, _parse_user),
                "active_user_id": null_to_empty(cache["active_user_id"].cast("string")),
            }
        )
        .withColumn(
            "active_user", when(col("active_user_id") != "", get(active_entries, 0))
        )
        .drop("parsed", "cache")
    )


def read_stored_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored user files, repartitioning highly compressed input to use all cores."""
    return parse_user_files(
        repartition_if_few_splits(read_table(spark, data_dir, "stored_files"))
    )


def explode_user_entries(readings: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``users`` into one row per entry, with ``keep_columns`` and a 1-based ``entry_no``."""
    entries = readings.select(*keep_columns, posexplode("users").alias("place", "user"))
    return entries.selectExpr(*keep_columns, "place + 1 AS entry_no", "user.*")
