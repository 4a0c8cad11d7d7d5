"""Replay saved windows, appending only the records that have not been ingested yet."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from kerbstone.functions.columns import first_matching_rule
from kerbstone.model.keys import MESSAGE_POSITION_KEY, RECORD_KEY, USER_SESSION_KEY
from kerbstone.operators.rows import first_per_key, union_by_name
from kerbstone.plans.ingest.bronze import BronzeStore
from kerbstone.plans.ingest.saved_windows import (
    SavedWindows,
    parse_windows,
    window_records,
)
from kerbstone.plans.ingest.windows import with_fallback_ids
from kerbstone.session import checkpoint, resolve_output_dir, run_concurrently
from kerbstone.sources.tables import read_table
from kerbstone.sources.topics import collect_topic_names

log = logging.getLogger(__name__)

FILE_KEY = ("file_name", "file_id")

# Window files get this suffix only once they have been fully written.
WINDOW_SUFFIX = ".wal"


def replay_windows(
    files: DataFrame, bronze: BronzeStore, landed: DataFrame | None = None
) -> DataFrame:
    """Append the records from window files that are in neither ``bronze`` nor ``landed``.

    Records are deduplicated, keeping the first by file name. Returns each file's ``status`` and its
    ``appended`` and ``skipped`` record counts. Corrupt files do not fail the job.
    """
    windows = parse_windows(files)
    records = first_per_key(
        window_records(windows, *FILE_KEY), RECORD_KEY, [*FILE_KEY, "record_no"]
    )
    if landed is not None:
        existing_keys = with_fallback_ids(landed).select(*RECORD_KEY).distinct()
        records = records.join(existing_keys, list(RECORD_KEY), "left_anti")
    records = checkpoint(
        with_fallback_ids(records).withColumn("table", bronze.table_name())
    )

    def append_new(table_name: str) -> DataFrame:
        """Append and return the records missing from a table.

        The append does not affect the result, because a read lists its files when it is created.
        """
        # Check the whole session: a record may already be stored in another hour's partition.
        table_records = records.where(col("table") == table_name)
        new_records = bronze.table(table_name).missing(
            table_records, RECORD_KEY, within=USER_SESSION_KEY
        )
        bronze.append(table_name, new_records)
        return new_records

    append_tasks = [
        partial(append_new, table_name)
        for table_name in collect_topic_names(records, "table")
    ]
    appended = union_by_name(
        [records.limit(0), *run_concurrently(bronze.spark, append_tasks)]
    )
    status = first_matching_rule(
        {"corrupt": ~col("is_readable"), "empty": col("records") == 0},
        otherwise="replayed",
    )
    record_count = when(col("is_readable"), col("records")).otherwise(0)
    report = checkpoint(
        windows.select(*FILE_KEY, status.alias("status"), record_count.alias("records"))
        .join(
            appended.groupBy(*FILE_KEY).agg(count("*").alias("appended")),
            list(FILE_KEY),
            "left",
        )
        .fillna({"appended": 0})
        .selectExpr(
            "file_id",
            "file_name",
            "status",
            "appended",
            "records - appended AS skipped",
        )
    )
    if corrupt_count := report.where(col("status") == "corrupt").count():
        log.warning("skipped %d corrupt window files", corrupt_count)
    return report


def replay_pending(
    saved_windows: SavedWindows,
    bronze: BronzeStore,
    on_replayed: Callable[[DataFrame], None] | None = None,
) -> None:
    """Replay a consumer's pending saved windows and pass their records to ``on_replayed``.

    The records carry their broker position, so bronze ends up as if the writes had never failed.
    """
    if not (pending_saves := saved_windows.pending()):
        return
    records = window_records(
        parse_windows(saved_windows.read(pending_saves))
    ).dropDuplicates(list(MESSAGE_POSITION_KEY))
    records = checkpoint(records.withColumn("table", bronze.table_name()))
    for table_name in collect_topic_names(records, "table"):
        bronze.append(table_name, records.where(col("table") == table_name))
    if on_replayed:
        on_replayed(records)
    saved_windows.mark_replayed(pending_saves)


def filter_window_files(stored_files: DataFrame) -> DataFrame:
    return stored_files.where(col("file_kind") == "failed_window")


def failed_window_replay(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replay stored window files, appending records not in ``telemetry_events`` or bronze."""
    files = filter_window_files(read_table(spark, data_dir, "stored_files"))
    return replay_windows(
        files.where(col("file_name").endswith(WINDOW_SUFFIX)),
        BronzeStore(spark, resolve_output_dir(spark, target)),
        landed=read_table(spark, data_dir, "telemetry_events"),
    )
