"""Per-machine user caches: the latest snapshot, the all-time directory and login merges."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, to_json, when

from kerbstone.functions.text import empty_to_null, null_to_empty
from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import first_per_key, last_per_key, union_by_name
from kerbstone.operators.timeline import Timeline, row_number
from kerbstone.plans.accounts.logins import filter_accepted_logins, read_logins
from kerbstone.plans.capture.user_files import (
    READING_ORDER,
    USER_DETAIL_COLUMNS,
    read_stored_user_files,
    explode_user_entries,
)
from kerbstone.session import checkpoint, resolve_output_dir
from kerbstone.sources.documents import write_listings
from kerbstone.sources.filesystem import (
    is_valid_partition_value,
    encode_partition_value,
)
from kerbstone.sources.sinks import AppendTable, SnapshotStore

log = logging.getLogger(__name__)

CACHED_USER_KEY = ("machine_uid", "user_id")


def _machine_readings(readings: DataFrame) -> DataFrame:
    return readings.where("is_readable AND machine_uid IS NOT NULL")


def get_current_entries(readings: DataFrame) -> DataFrame:
    """Return the entries of each machine's latest readable file, with an ``is_active`` flag."""
    files = _machine_readings(readings).select(
        "machine_uid", *READING_ORDER, "users", "active_user_id"
    )
    latest_files = last_per_key(files, ["machine_uid"], READING_ORDER)
    return (
        explode_user_entries(latest_files, "machine_uid", "active_user_id")
        .withColumn(
            "is_active", col("user_id").eqNullSafe(empty_to_null("active_user_id"))
        )
        .drop("active_user_id")
    )


def _number_entries(users: DataFrame, order_column: str) -> DataFrame:
    """Add a 1-based ``entry_no`` per machine. Expects ``users`` to be checkpointed."""
    ranked = Timeline(["machine_uid"], [order_column], like=users).scan(
        users, rank=row_number()
    )
    return ranked.withColumn("entry_no", col("rank").cast("int"))


def build_user_directory(readings: DataFrame) -> DataFrame:
    """Deduplicate each machine's users, keeping their latest details and first-seen order."""
    entries = explode_user_entries(
        _machine_readings(readings), "machine_uid", *READING_ORDER
    )
    order_columns = [*READING_ORDER, "entry_no"]
    users = last_per_key(
        entries,
        CACHED_USER_KEY,
        order_columns,
        first_write=F.min(struct(*order_columns)),
        writes=count("*"),
    )
    numbered = _number_entries(checkpoint(users), "first_write")
    return numbered.select(*CACHED_USER_KEY, "entry_no", *USER_DETAIL_COLUMNS, "writes")


def merge_logins(entries: DataFrame, logins: DataFrame) -> DataFrame:
    """Merge accepted logins into the output of ``get_current_entries``.

    Existing users keep their details, new users are appended, and the last to log in becomes active.
    """
    login_entries = logins.selectExpr(
        *CACHED_USER_KEY,
        "typed_email AS email",
        "'' AS display_name",
        "requested_at AS created_at",
        "moment",
        "true AS is_active",
    )
    # Stored entries have a null `moment`, so they sort before all logins.
    all_entries = union_by_name([entries, login_entries]).withColumn(
        "order", struct("moment", "entry_no")
    )
    last_activation = F.max(when(col("is_active"), col("order")))
    users = checkpoint(
        first_per_key(
            all_entries, CACHED_USER_KEY, ["order"], activated=last_activation
        )
    )
    active_users = users.groupBy("machine_uid").agg(
        max_by("user_id", "activated").alias("active_id")
    )
    return lookup_join(
        _number_entries(users, "order"), active_users, "machine_uid"
    ).selectExpr(
        *CACHED_USER_KEY,
        "entry_no",
        *USER_DETAIL_COLUMNS,
        "user_id <=> active_id AS is_active",
    )


def write_user_files(users: DataFrame, path: str) -> None:
    """Write each machine's merged users as one JSON file in a directory named after the machine."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    active_user_id = null_to_empty(F.max(when(col("is_active"), col("user_id"))))
    # A hashed directory name does not identify the machine, so store the UID in the file instead.
    fallback_uid = F.max(
        when(~is_valid_partition_value("machine_uid"), col("machine_uid"))
    )
    write_listings(
        users,
        path,
        name=encode_partition_value("machine_uid"),
        head=struct(
            fallback_uid.alias("machine_uid"), active_user_id.alias("active_user_id")
        ),
        key="users",
        item=to_json(
            struct(col("user_id").alias("id"), *USER_DETAIL_COLUMNS), json_options
        ),
        order=col("entry_no"),
    )


def user_cache_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List each machine's users in stored order, marking the active one with '*'.

    Malformed files are written to ``quarantine/user_files`` and their count is logged.
    """
    readings = read_stored_user_files(spark, data_dir)
    path = f"{resolve_output_dir(spark, target)}/quarantine/user_files"
    quarantine = AppendTable(spark, path, TABLE_DDLS["stored_files"], key=["file_id"])
    quarantine.append_missing(readings.where("NOT is_readable"))
    if malformed_count := quarantine.read().count():
        log.warning("%d malformed user files, see %s", malformed_count, path)
    return get_current_entries(readings).selectExpr(
        "machine_uid",
        "entry_no",
        "user_id",
        *USER_DETAIL_COLUMNS,
        "if(is_active, '*', '') AS marker",
    )


def cached_user_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge all user-file readings into one user directory per machine and persist it."""
    directory = build_user_directory(read_stored_user_files(spark, data_dir))
    return SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/users").replace(
        "directory", directory
    )


def user_cache_login_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge accepted logins into each machine's user cache and write the updated user files."""
    entries = get_current_entries(read_stored_user_files(spark, data_dir))
    users = checkpoint(
        merge_logins(entries, filter_accepted_logins(read_logins(spark, data_dir)))
    )
    store = SnapshotStore(spark, f"{resolve_output_dir(spark, target)}/users")
    store.commit(files=partial(write_user_files, users))
    return users
