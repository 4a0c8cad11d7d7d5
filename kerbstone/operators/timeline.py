"""Skew-tolerant window functions over keyed, ordered rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``Timeline`` counts the rows
first and range-partitions each hot key into slices of consecutive rows. The window runs per slice,
and a one-row summary of each slice carries state across slice boundaries. Results never depend on
the boundaries; with no hot keys there are none, and the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from kerbstone.functions.columns import ColumnOrName, as_column
from kerbstone.operators.joins import broadcasts_needed
from kerbstone.session import checkpoint

# Session config for the target rows per slice. The target is raised if it would produce too many
# slices, and lowered, down to a minimum, if it would produce too few.
SLICE_ROWS_SETTING = "spark.kerbstone.timeline.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
MIN_SLICE_ROWS = 500
MIN_SLICES = 8

# These limit the sample size, and therefore the number of boundaries and slice summaries.
MAX_SLICES = 32_768
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 16

SEARCH_FAN_OUT = 16


@dataclass(frozen=True)
class Scan:
    """A window computation that can resume at a slice boundary.

    ``over_rows`` runs within a slice, ``summary`` aggregates a slice (given each row's position) to
    one value, ``over_slices`` runs over those summaries, and ``merge`` combines the two results.
    """

    value: Column
    over_rows: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    over_slices: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def last_non_null(value: ColumnOrName) -> Scan:
    """Scan for the last non-null value up to and including the current row."""
    return Scan(
        as_column(value),
        _over_running_frame(_last),
        _last_by,
        _over_preceding_frame(_last),
        coalesce,
    )


def previous_non_null(value: ColumnOrName) -> Scan:
    """Scan for the last non-null value before the current row."""
    return Scan(
        as_column(value),
        _over_preceding_frame(_last),
        _last_by,
        _over_preceding_frame(_last),
        coalesce,
    )


def next_row(*columns: ColumnOrName) -> Scan:
    """Scan for a struct of the next row's ``columns``; null on a key's last row."""
    return Scan(struct(*columns), _lead, min_by, _lead, coalesce)


def running_sum(value: ColumnOrName) -> Scan:
    """Scan for the sum up to and including the current row; ``value`` must not be null."""
    return Scan(
        as_column(value),
        _over_running_frame(F.sum),
        _ignore_position(F.sum),
        _over_preceding_frame(F.sum),
        _add_carry,
    )


def row_number() -> Scan:
    """Scan for the 1-based row number within each key."""
    return running_sum(lit(1))


def running_max(value: ColumnOrName) -> Scan:
    """Scan for the maximum value up to and including the current row."""
    return Scan(
        as_column(value),
        _over_running_frame(F.max),
        _ignore_position(F.max),
        _over_preceding_frame(F.max),
        greatest,
    )


def preceding_min(value: ColumnOrName) -> Scan:
    """Scan for the minimum value before the current row."""
    return Scan(
        as_column(value),
        _over_preceding_frame(F.min),
        _ignore_position(F.min),
        _over_preceding_frame(F.min),
        least,
    )


class Timeline:
    """A window partitioned by ``keys`` and totally ordered within each key by ``order``.

    ``like`` is counted on construction and, if a key is hot, sampled for slice boundaries. It needs
    only the key and order columns and roughly the same distribution as the rows to be scanned, so
    pass the cheapest such DataFrame: the source table rather than one derived from it.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], like: DataFrame
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._position = struct(*order)
        self._cuts = self._sample_cuts(like)
        self._most_cuts, self._may_broadcast = self._measure_cuts()

    @property
    def is_sliced(self) -> bool:
        return self._most_cuts > 0

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to ``df``."""
        if self.is_sliced:
            return self._scan_slices(df, scans)
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return df.withColumns(
            {name: scan.over_rows(scan.value, window) for name, scan in scans.items()}
        )

    def settle(self, df: DataFrame) -> DataFrame:
        """Checkpoint an expensive ``df`` if there are slices, since a scan then reads it twice."""
        return checkpoint(df) if self.is_sliced else df

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row; null for unsliced keys.

        The key's boundaries form a search tree with one join per level, so no row carries or is
        compared with more than ``SEARCH_FAN_OUT`` of them at a time.
        """
        strides = [1]
        while strides[-1] * SEARCH_FAN_OUT <= self._most_cuts:
            strides.append(strides[-1] * SEARCH_FAN_OUT)
        child_index = size(
            F.filter("_cuts", lambda boundary: boundary <= self._position)
        )
        df = df.withColumn("_slice", lit(0))
        for stride in reversed(strides):
            df = (
                df.join(self._tree_level(stride), [*self.keys, "_slice"], "left")
                .withColumn("_slice", col("_first") + stride * child_index)
                .drop("_first", "_cuts")
            )
        return df

    def _tree_level(self, stride: int) -> DataFrame:
        """Build tree nodes that each hold every ``stride``-th boundary from slice ``_first`` on."""
        node_starts = sequence(lit(0), size("_cuts"), lit(stride * SEARCH_FAN_OUT))
        indices = [col("_first") + child * stride for child in range(1, SEARCH_FAN_OUT)]
        boundaries = array(*(try_element_at("_cuts", index) for index in indices))
        nodes = self._cuts.withColumn("_first", explode(node_starts))
        level = nodes.withColumns({"_slice": col("_first"), "_cuts": boundaries})
        return broadcast(level) if self._may_broadcast else level

    def _sample_cuts(self, df: DataFrame) -> DataFrame | None:
        """Sample sorted slice boundaries for each hot key; return None if no key is hot."""
        spark = df.sparkSession
        key_counts = df.groupBy(*self.keys).count()
        total_rows, max_key_rows = key_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not total_rows or max_key_rows <= 2 * (
            slice_rows := _rows_per_slice(spark, total_rows)
        ):
            return None

        step = min(SAMPLES_PER_SLICE, slice_rows)
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy("_cut"))
        return checkpoint(
            df.select(*self.keys, self._position.alias("_cut"))
            .sample(step / slice_rows, seed=0)
            .withColumn("_before", rank - 1)
            .where((col("_before") > 0) & (col("_before") % step == 0))
            .groupBy(*self.keys)
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
        )

    def _measure_cuts(self) -> tuple[int, bool]:
        """Return the maximum boundary count per key and whether all boundaries fit a broadcast."""
        if self._cuts is None:
            return 0, True
        boundaries = self._cuts.select(
            *self.keys, size("_cuts").alias("_count"), explode("_cuts")
        )
        max_count, num_broadcasts = boundaries.agg(
            F.max("_count"), broadcasts_needed()
        ).first()
        return max_count or 0, num_broadcasts <= 1

    def _scan_slices(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sliced_df = self.with_slice(df)
        slice_key = [*self.keys, "_slice"]
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)

        summary_exprs = []
        carry_exprs = {}
        result_exprs = {}
        for name, scan in scans.items():
            carry_col = f"_carry_{name}"
            summary_exprs.append(
                scan.summary(scan.value, self._position).alias(carry_col)
            )
            carry_exprs[carry_col] = scan.over_slices(
                col(carry_col), cross_slice_window
            )
            result_exprs[name] = scan.merge(
                scan.over_rows(scan.value, slice_window), col(carry_col)
            )

        hot_slices = sliced_df.where(isnotnull("_slice")).groupBy(*slice_key)
        carry_df = hot_slices.agg(*summary_exprs).withColumns(carry_exprs)
        # The window needs the same shuffle as this join, so a broadcast would save nothing.
        joined_df = sliced_df.join(carry_df, slice_key, "left").withColumns(
            result_exprs
        )
        return joined_df.select(*dict.fromkeys([*df.columns, *scans]))


def as_of_join(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    *,
    wanted: Column,
    offered: Column,
    name: str,
    like: DataFrame | None = None,
    **scans: Scan,
) -> DataFrame:
    """Return the ``wanted`` rows with their key's latest ``offered`` value at or before ``time``.

    ``wanted`` selects the left side of the join, and rows with a non-null ``offered`` form the
    right side; a row may be on both. Ties on ``time`` go to the highest ``tiebreak``. To join two
    tables, pass their union. This takes a single sort and no pairwise join, and backward-looking
    ``scans`` over the left rows can reuse that sort. See ``Timeline`` for ``like``.
    """
    is_left = col("_wants")
    sample_df = (df if like is None else like).withColumn(
        "_wants", F.hash(tiebreak) > 0
    )
    timeline = Timeline(keys, [time, "_wants", tiebreak], sample_df)

    tagged_df = (
        df.withColumn("_wants", explode(lit([False, True])))
        .where(when(is_left, wanted).otherwise(offered.isNotNull()))
        .withColumn(name, when(~is_left, offered))
    )
    left_scans = {
        key: replace(scan, value=when(is_left, scan.value))
        for key, scan in scans.items()
    }
    return (
        timeline.scan(tagged_df, **{name: last_non_null(name)}, **left_scans)
        .where(is_left)
        .drop("_wants")
    )


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    target_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_rows = total_rows // min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    max_rows = max(total_rows // MIN_SLICES, MIN_SLICE_ROWS)
    return max(min_rows, min(target_rows, max_rows))


def _over_running_frame(
    agg_fn: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, w: agg_fn(value).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )


def _over_preceding_frame(
    agg_fn: Callable[[Column], Column],
) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, w: agg_fn(value).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )


def _ignore_position(
    agg_fn: Callable[[Column], Column],
) -> Callable[[Column, Column], Column]:
    return lambda value, _position: agg_fn(value)


def _lead(value: Column, window: WindowSpec) -> Column:
    return lead(value).over(window)


def _last(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _last_by(value: Column, position: Column) -> Column:
    return max_by(value, when(value.isNotNull(), position))


def _add_carry(local: Column, carried: Column) -> Column:
    return local + coalesce(carried, lit(0))
