"""Resolve the active user of each user-file reading and derive identity validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, size, when

from kerbstone.functions.columns import first_matching_rule
from kerbstone.functions.text import empty_to_null
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.timeline import Timeline, next_row, previous_non_null
from kerbstone.plans.capture.user_files import (
    READING_ORDER,
    parse_user_files,
    read_stored_user_files,
    filter_user_files,
)
from kerbstone.session import checkpoint
from kerbstone.sources.tables import read_table


def build_identity_periods(stored_files: DataFrame) -> DataFrame:
    """Return one row per identity change in a run, valid until the next change.

    A reading starts a new period if its active user ID differs from the previous readable reading
    and that user is in the cache. Changing only the display name does not start a period, and the
    last identity remains in effect after sign-out.
    """
    run_files = filter_user_files(stored_files).where(col("run_id").isNotNull())
    timeline = Timeline(["run_id"], READING_ORDER, like=run_files)
    readings = timeline.settle(
        parse_user_files(run_files)
        .where("is_readable")
        .select("run_id", *READING_ORDER, "active_user_id", "active_user")
    )
    changes = timeline.scan(
        readings, id_before=previous_non_null("active_user_id")
    ).where("active_user IS NOT NULL AND active_user_id IS DISTINCT FROM id_before")
    return timeline.scan(
        timeline.settle(changes), after=next_row("read_at")
    ).selectExpr(
        "file_id",
        "run_id",
        "active_user.user_id AS usuario_id",
        "active_user.display_name AS username",
        "read_at AS valid_from",
        "after.read_at AS valid_to",
    )


def build_new_identity_periods(
    stored_files: DataFrame, run_states: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the identity periods after each run's ``read_until`` watermark, and the readings.

    Files before the watermark are not parsed. The file at the watermark is included as the baseline
    for detecting the next change.
    """
    watermarks = broadcast_if_small(run_states.select("run_id", "read_until"))
    recent_files = stored_files.join(watermarks, "run_id", "left").where(
        "(read_at < read_until) IS NOT TRUE"
    )
    recent_files = checkpoint(recent_files.drop("read_until"))
    periods = build_identity_periods(recent_files).join(watermarks, "run_id", "left")
    readings = (
        parse_user_files(recent_files).where("is_readable").select("run_id", "read_at")
    )
    return periods.where("(valid_from <= read_until) IS NOT TRUE"), readings


def identity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's identity validity periods from its user-file readings."""
    return build_identity_periods(read_table(spark, data_dir, "stored_files"))


def active_user_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the active user of each user-file reading, with a status explaining any failure."""
    is_readable = col("is_readable")
    status = first_matching_rule(
        {
            "malformed": ~is_readable,
            "no_active_user": col("active_user_id") == "",
            "not_in_cache": isnull("active_user"),
        },
        otherwise="ok",
    )
    detail_columns = {
        "active_user_id": empty_to_null("active_user_id"),
        "email": col("active_user.email"),
        "display_name": col("active_user.display_name"),
        "cached_users": size("users"),
    }
    return read_stored_user_files(spark, data_dir).select(
        "file_id",
        "run_id",
        status.alias("status"),
        *(
            when(is_readable, value).alias(name)
            for name, value in detail_columns.items()
        ),
    )
