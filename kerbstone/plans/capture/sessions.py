"""Cutting a producer's run into driving sessions.

The game restarts its physics packet counter with every session, so a session begins wherever that
counter falls. Graphics and static pages belong to whichever session is current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from kerbstone.functions.columns import map_lookup, deterministic_uuid
from kerbstone.functions.pages import packet_id
from kerbstone.model.pages import PAGE_KINDS, PHYSICS, STATIC
from kerbstone.operators.rows import union_by_name
from kerbstone.operators.timeline import (
    Timeline,
    last_non_null,
    previous_non_null,
    running_sum,
)
from kerbstone.plans.capture.pages import page_error_reason
from kerbstone.sources.tables import read_table

# Within one instant, identity changes come first and then the pages by kind.
CAPTURE_ORDER = ("captured_at", "turn", "capture_id")
IDENTITY_SORT_RANK = -1

RUN_STATE_DDL = (
    "run_id bigint, session_ordinal bigint, counter int, "
    "identity struct<usuario_id string, username string>, read_until timestamp"
)


def _session_id() -> Column:
    return deterministic_uuid("session", "run_id", "session_ordinal")


def _page_kind_rank() -> Column:
    return map_lookup(
        "page_kind", {kind.name: turn for turn, kind in enumerate(PAGE_KINDS)}
    )


def filter_valid_pages(captures: DataFrame) -> DataFrame:
    """The captures that can be decoded, with their ``packet_id`` and their ``turn``."""
    packet = when(col("page_kind") != STATIC.name, packet_id("page_bytes"))
    valid = captures.where(page_error_reason().isNull())
    return valid.withColumns({"turn": _page_kind_rank(), "packet_id": packet})


def attribute_pages(
    captures: DataFrame,
    identities: DataFrame | None = None,
    resumed: DataFrame | None = None,
) -> DataFrame:
    """The headers of valid pages, with ``packet_id``, ``session_ordinal`` and ``session_id``.

    With ``identities`` (see ``identity_periods``) each page also gets the ``identity`` in force, or
    null, and the reading that it holds ``since``; both ride along in the same sort. ``resumed``
    continues runs from their ``run_states``.
    """
    timeline = Timeline(
        ["run_id"], CAPTURE_ORDER, like=captures.withColumn("turn", _page_kind_rank())
    )

    kind = col("page_kind")
    rows = [
        filter_valid_pages(captures)
        .withColumn("counter", when(kind == PHYSICS.name, col("packet_id")))
        .drop("page_bytes")
    ]
    scans = {"counter_before": previous_non_null("counter")}
    resets = when(col("counter") < coalesce("counter_before", lit(0)), 1).otherwise(0)
    if identities is not None:
        rows.append(
            identities.selectExpr(
                "run_id",
                "valid_from AS captured_at",
                f"{IDENTITY_SORT_RANK} AS turn",
                "file_id AS capture_id",
                "struct(usuario_id, username) AS identity",
                "struct(valid_from, file_id) AS since",
            )
        )
        scans |= {name: last_non_null(name) for name in ("identity", "since")}
    if resumed is not None:
        # Having no capture time, these rows sort before all pages of their run.
        carried = ("run_id", "counter", "identity", "session_ordinal AS resets_so_far")
        rows.append(resumed.selectExpr(*carried))
        resets = coalesce("resets_so_far", resets)

    compared = timeline.scan(timeline.settle(union_by_name(rows)), **scans)
    return (
        timeline.scan(timeline.settle(compared), session_ordinal=running_sum(resets))
        .where(kind.isNotNull())
        .withColumn("session_id", _session_id())
        .drop("counter_before", "resets_so_far")
    )


def compute_run_states(
    pages: DataFrame, resumed: DataFrame, readings: DataFrame
) -> DataFrame:
    """Where each run stands after some attributed pages that continued from ``resumed``.

    ``read_until`` is the last of the readable user-file ``readings`` that the pages have passed.
    """

    def last(name: str) -> Column:
        return max_by(name, when(isnotnull(name), struct(*CAPTURE_ORDER))).alias(name)

    reached = pages.groupBy("run_id").agg(F.max("captured_at").alias("reached"))
    passed = readings.join(reached, "run_id").where("read_at <= reached")
    return (
        union_by_name(
            [pages, resumed, passed.selectExpr("run_id", "read_at AS read_until")]
        )
        .groupBy("run_id")
        .agg(
            F.max("session_ordinal").alias("session_ordinal"),
            last("counter"),
            last("identity"),
            F.max("read_until").alias("read_until"),
        )
    )


def packet_reset_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the driving sessions of each producer run, with their span and their pages."""
    # The counter never falls within a session, so its extremes are its first and last value.
    return (
        attribute_pages(read_table(spark, data_dir, "page_captures"))
        .groupBy("run_id", "session_ordinal")
        .agg(
            _session_id().alias("session_id"),
            F.min("captured_at").alias("started_at"),
            F.max("captured_at").alias("ended_at"),
            *(
                count_if(col("page_kind") == kind.name).alias(f"{kind.name}_pages")
                for kind in PAGE_KINDS
            ),
            F.min("counter").alias("first_packet"),
            F.max("counter").alias("last_packet"),
        )
    )
