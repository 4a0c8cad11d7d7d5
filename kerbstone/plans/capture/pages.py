"""Validate, quarantine and decode captured pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from kerbstone.functions.columns import first_matching_rule, map_lookup
from kerbstone.functions.pages import decode_page
from kerbstone.functions.times import timestamp_to_utc_date
from kerbstone.model.pages import GRAPHICS, PAGE_KINDS, PHYSICS, STATIC, PageKind
from kerbstone.model.schemas import TABLE_DDLS
from kerbstone.session import resolve_output_dir
from kerbstone.sources.sinks import AppendTable
from kerbstone.sources.tables import read_table

CAPTURE_COLUMNS = ("capture_id", "run_id", "captured_at")


def _actual_bytes() -> Column:
    return coalesce(octet_length("page_bytes"), lit(0))


def _expected_bytes() -> Column:
    return map_lookup("page_kind", {kind.name: kind.size for kind in PAGE_KINDS})


def page_error_reason() -> Column:
    """Return why a page cannot be decoded, or null if it can. Only kind and size are checked."""
    return first_matching_rule(
        {
            "unknown_kind": _expected_bytes().isNull(),
            "invalid_size": _actual_bytes() != _expected_bytes(),
        }
    )


class PageQuarantine:
    """Quarantine table for rejected pages, with their raw bytes and rejection reason."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = AppendTable(
            spark,
            f"{target}/quarantine/pages",
            f"{TABLE_DDLS['page_captures']}, reason string, got_bytes int, want_bytes int, date date",
            key=["capture_id"],
            partition_by=["date"],
        )

    def add(self, pages: DataFrame) -> None:
        """Quarantine the rows of ``pages`` that have a non-null ``reason``."""
        detail_columns = {
            "got_bytes": _actual_bytes(),
            "want_bytes": _expected_bytes(),
            "date": timestamp_to_utc_date("captured_at"),
        }
        self.table.append_missing(
            pages.where(col("reason").isNotNull()).withColumns(detail_columns)
        )


def decode_pages(
    captures: DataFrame, kind: PageKind, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Decode valid pages of one kind into a column per field, or only ``field_names`` if given."""
    decoded = (
        captures.where((col("page_kind") == kind.name) & (_actual_bytes() == kind.size))
        .select(
            *CAPTURE_COLUMNS, decode_page("page_bytes", kind, field_names).alias("page")
        )
        .select(*CAPTURE_COLUMNS, "page.*")
    )
    return decoded.toDF(*(name.lower() for name in decoded.columns))


def physics_page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw physics pages into typed columns."""
    return decode_pages(read_table(spark, data_dir, "page_captures"), PHYSICS)


def graphics_page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw graphics pages (lap times, flags and car positions) into typed columns."""
    return decode_pages(read_table(spark, data_dir, "page_captures"), GRAPHICS)


def static_page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw static pages (car, track and player strings) into typed columns."""
    return decode_pages(read_table(spark, data_dir, "page_captures"), STATIC)


def page_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine pages that cannot be decoded, recording their actual and expected sizes."""
    captures = read_table(spark, data_dir, "page_captures")
    quarantine = PageQuarantine(spark, resolve_output_dir(spark, target))
    quarantine.add(captures.withColumn("reason", page_error_reason()))
    return quarantine.table.read().select(
        "capture_id", "run_id", "page_kind", "reason", "got_bytes", "want_bytes"
    )
