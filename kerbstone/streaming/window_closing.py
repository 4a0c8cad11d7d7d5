"""Emit each window once when the stream clock closes it, and store late rows as corrections."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    timestamp_millis,
    when,
    zeroifnull,
)

from kerbstone.functions.times import timestamp_to_utc_date, ms_to_utc_date
from kerbstone.model.keys import STREAM_KEY
from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.plans.ingest.windows import assign_windows
from kerbstone.session import resolve_output_dir
from kerbstone.sources.commits import Commit
from kerbstone.sources.sinks import AppendTable
from kerbstone.streaming.clock import (
    ClockedStream,
    to_watermark_time,
    is_on_time,
    stream_stored_events,
)

_WINDOW_KEY = (*STREAM_KEY, "start_ms")


class WindowClosing(ClockedStream):
    """Counts the rows of each open window in the state store.

    When the stream clock reaches a window's end, regardless of which key advanced it, the
    watermark evicts the window and it is appended to ``announcements``. A row that arrives at or
    after the end of its window creates no window state and is appended in full to ``corrections``.
    """

    name = "window_closing"
    summary_ddl = "topic string, usuario_id string, session_id string, start_ms long, records long"

    @cached_property
    def announcements(self) -> AppendTable:
        schema = f"{self.summary_ddl}, closed_by string, closed_at timestamp, date date"
        path = f"{self.target}/{self.name}/announcements"
        return AppendTable(self.spark, path, schema, _WINDOW_KEY, ["date"])

    @cached_property
    def corrections(self) -> AppendTable:
        schema = f"{TABLE_DDLS['telemetry_events']}, date date"
        path = f"{self.target}/{self.name}/corrections"
        return AppendTable(self.spark, path, schema, ["record_id"], ["date"])

    def details(self) -> list[Column]:
        return [when(~is_on_time(), col("event")).alias("event")]

    def reduce(self, arrivals_df: DataFrame, commit: Commit) -> DataFrame:
        late_df = arrivals_df.where(~is_on_time()).select("event.*")
        self.corrections.append_missing(
            late_df.withColumn("date", timestamp_to_utc_date("received_at"))
        )
        by_window = arrivals_df.where(is_on_time()).groupBy(
            *_WINDOW_KEY, to_watermark_time(col("end_ms"))
        )
        return by_window.agg(count("*").alias("records"))

    def close(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy("due", "is_tick", *_WINDOW_KEY).agg(
            F.sum("records").alias("records"),
            F.min("first_arrival").alias("first_arrival"),
        )

    def announce(self, closed_df: DataFrame) -> None:
        # A clock tick is evicted from state together with the windows it closes. The unpartitioned
        # window function scans only one row per window boundary, however many windows end there.
        due_desc_window = Window.orderBy(desc("due"))
        close_times_df = (
            closed_df.groupBy("due")
            .agg(F.min("first_arrival").alias("first_arrival"))
            .select(
                "due", F.min("first_arrival").over(due_desc_window).alias("closed_at")
            )
        )
        derived_columns = {
            "closed_by": when(isnull("closed_at"), "shutdown").otherwise("clock"),
            "date": ms_to_utc_date("start_ms"),
        }
        windows_df = lookup_join(closed_df.where("NOT is_tick"), close_times_df, "due")
        self.announcements.append_missing(windows_df.withColumns(derived_columns))

    def status(self) -> DataFrame:
        """Summarize the output written for each window. Open windows have no row yet."""
        late_df = assign_windows(self.corrections.read(), self.window_ms).select(
            *_WINDOW_KEY
        )
        return (
            union_by_name([self.announcements.read(), late_df])
            .groupBy(*STREAM_KEY, timestamp_millis("start_ms").alias("window_start"))
            .agg(
                coalesce(F.max("closed_by"), lit("never_opened")).alias("closed_by"),
                F.max("closed_at").alias("closed_at"),
                count("closed_by").alias("announcements"),
                zeroifnull(F.sum("records")).alias("announced_records"),
                count_if(isnull("closed_by")).alias("corrections"),
            )
        )


def stream_window_closing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit each five-minute window when it closes, and store late rows as corrections."""
    stream = WindowClosing(
        stream_stored_events(spark, data_dir), resolve_output_dir(spark, target)
    )
    stream.shut_down()
    return stream.status()
