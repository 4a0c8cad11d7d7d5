"""Exact k-nearest-neighbour search within groups, without an all-pairs comparison.

Each group is partitioned by median splits into cells of bounded size. A point searches its own cell
first, then only cells whose bounding box is closer than its current k-th neighbour. Cells and boxes
use a low-dimensional projection (``guide``), while distances use the full vectors. The boxes are
broadcast in pages, with the page count determined by their measured size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    least,
    lit,
    log2,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from kerbstone.operators.joins import broadcasts_needed, lookup_join
from kerbstone.session import checkpoint

CELL_KEY = ("group", "cell")

MAX_SPLITS_PER_PASS = 3
CELLS_PER_PASS_GROWTH = 16
DISTANCES_PER_CHUNK = 2**20


def nearest_neighbours(points: DataFrame, k: int, cell_size: int = 1024) -> DataFrame:
    """Find each point's ``k`` nearest candidates in the same group with a different owner.

    ``points`` has a unique string ``id``, a ``group``, an ``owner``, a ``vector`` of doubles and
    ``is_candidate``. Returns ``id``, ``neighbour``, their Euclidean ``distance`` and the rank
    ``place``. High-dimensional vectors should include a ``guide``: an orthogonal projection onto a
    few dimensions. Projected distances are lower bounds, so it affects performance but not results.
    """
    if "guide" not in points.columns:
        points = points.withColumn("guide", col("vector"))
    points = checkpoint(points.withColumn("cell", lit(0).cast("bigint")))
    num_dims = points.agg(F.max(size("guide"))).first()[0]
    points = _split_cells(points, cell_size, num_dims or 1)
    candidates = points.where("is_candidate")
    neighbours = _top_k(
        _search_cells(points.withColumn("share", lit(0)), candidates, lit(0), k), k
    )

    multi_cell_points = points.where("cell <> 0")
    for boxes in _iter_bounding_box_pages(
        multi_cell_points.where("is_candidate"), num_dims or 1
    ):
        broadcast_boxes = points.sparkSession.sparkContext.broadcast(boxes)
        ranks = range(CELLS_PER_PASS_GROWTH)
        while any(len(cells) > ranks.start for cells, *_ in boxes.values()):
            neighbours = checkpoint(neighbours)
            radii = neighbours.where(col("place") == k).selectExpr(
                "id", "distance AS radius"
            )
            queries = checkpoint(
                _route_to_cells(
                    multi_cell_points.join(radii, "id", "left"), broadcast_boxes, ranks
                )
            )
            if queries.isEmpty():
                break
            new_neighbours = _search_cells_salted(queries, candidates, cell_size, k)
            neighbours = _top_k(neighbours.drop("place").unionByName(new_neighbours), k)
            ranks = range(ranks.stop, ranks.stop * CELLS_PER_PASS_GROWTH)
        broadcast_boxes.unpersist()
    return neighbours


def _split_cells(points: DataFrame, cell_size: int, num_dims: int) -> DataFrame:
    """Bisect cells along their highest-variance axes until none exceeds ``cell_size`` points."""
    projection = col("guide")
    axis_stats = [
        struct(
            var_pop(projection[axis]).alias("width"),
            lit(axis).alias("axis"),
            percentile_approx(projection[axis], 0.5, 100).alias("median"),
        )
        for axis in range(num_dims)
    ]
    num_splits = least(ceil(log2(count("*") / cell_size)), lit(MAX_SPLITS_PER_PASS))
    best_splits = F.slice(
        sort_array(array(*axis_stats), asc=False), 1, num_splits.cast("int")
    )

    def is_below(split: Column) -> Column:
        """Compare with the median, breaking ties by hash so duplicate points are split too."""
        value = get(projection, split["axis"])
        tiebreak = xxhash64("id", "cell", split["axis"]) < 0
        return (value < split["median"]) | ((value == split["median"]) & tiebreak)

    child_cell = when(
        isnotnull("splits"), xxhash64("cell", transform("splits", is_below))
    )
    while True:
        cells = points.groupBy(*CELL_KEY).agg(
            when(num_splits > 0, best_splits).alias("splits")
        )
        oversized_cells = checkpoint(cells.dropna())
        if oversized_cells.isEmpty():
            return points
        reassigned = lookup_join(points, oversized_cells, CELL_KEY).withColumn(
            "cell", coalesce(child_cell, "cell")
        )
        points = checkpoint(reassigned.drop("splits"))


def _iter_bounding_box_pages(
    candidates: DataFrame, num_dims: int
) -> Iterator[dict[str, list]]:
    """Yield pages mapping each group to its cell ids, lower and upper bounds, and sole owners."""
    coordinates = [col("guide")[axis] for axis in range(num_dims)]
    cells = checkpoint(
        candidates.groupBy(*CELL_KEY).agg(
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
            when(F.min("owner") == F.max("owner"), F.min("owner")).alias("sole_owner"),
        )
    )
    num_pages = cells.agg(broadcasts_needed()).first()[0]
    for page in range(num_pages):
        page_cells = cells.where(pmod(xxhash64(*CELL_KEY), lit(num_pages)) == page)
        boxes_by_group = defaultdict(list)
        for group, *box in sorted(page_cells.collect()):
            boxes_by_group[group].append(box)
        yield {
            group: list(map(np.array, zip(*boxes)))
            for group, boxes in boxes_by_group.items()
        }


def _iter_chunks(pdf: pd.DataFrame, distances_per_row: int) -> Iterator[pd.DataFrame]:
    chunk_size = max(1, DISTANCES_PER_CHUNK // distances_per_row)
    return (
        pdf.iloc[start : start + chunk_size] for start in range(0, len(pdf), chunk_size)
    )


def _route_to_cells(points: DataFrame, boxes: Broadcast, ranks: range) -> DataFrame:
    """Route each point to other cells within its radius whose distance rank is in ``ranks``."""

    def route_group(group_pdf: pd.DataFrame, group: str) -> Iterator[pd.DataFrame]:
        cells, low, high, sole_owners = boxes.value[group]
        for chunk in _iter_chunks(group_pdf, len(cells)):
            vectors = np.stack(chunk["guide"])[:, None, :]
            box_dists = np.linalg.norm(vectors - np.clip(vectors, low, high), axis=2)
            box_dists[chunk["cell"].to_numpy()[:, None] == cells] = np.inf
            box_dists[chunk["owner"].to_numpy()[:, None] == sole_owners] = np.inf
            nearest = np.argsort(box_dists, axis=1, kind="stable")[
                :, ranks.start : ranks.stop
            ]
            radius = chunk["radius"].to_numpy(float, na_value=np.inf)[:, None]
            row_idx, rank_idx = np.nonzero(
                np.take_along_axis(box_dists, nearest, axis=1) < radius
            )
            yield chunk.iloc[row_idx].assign(cell=cells[nearest[row_idx, rank_idx]])

    def route_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, group_pdf in batch[batch["group"].isin(boxes.value)].groupby(
                "group"
            ):
                yield from route_group(group_pdf, group)

    return points.mapInPandas(route_batches, points.schema)


def _search_cells_salted(
    queries: DataFrame, candidates: DataFrame, queries_per_salt: int, k: int
) -> DataFrame:
    """Run ``_search_cells``, salting the queries and replicating the candidates of hot cells."""
    salt_counts = queries.groupBy(*CELL_KEY).agg(
        ceil(count("*") / queries_per_salt).cast("int").alias("shares")
    )
    salted_queries = lookup_join(queries, salt_counts, CELL_KEY).withColumn(
        "share", pmod(F.hash("id"), "shares")
    )
    candidate_salt = explode(sequence(lit(0), col("shares") - 1))
    return _search_cells(
        salted_queries,
        lookup_join(candidates, salt_counts, CELL_KEY, "inner"),
        candidate_salt,
        k,
    )


def _compute_nearest(pdf: pd.DataFrame, k: int) -> Iterator[tuple[str, str, float]]:
    """Yield each query's ``k`` nearest other-owner candidates, padded with infinite distances."""
    candidates = pdf[pdf["is_host"]].sort_values("id")
    if candidates.empty:
        return
    candidate_axes = np.stack(candidates["vector"], axis=1)
    candidate_ids = candidates["id"].to_numpy()
    owner_codes, owners = pd.factorize(candidates["owner"])
    for queries in _iter_chunks(pdf[~pdf["is_host"]], len(candidates)):
        squared_dists = np.where(
            owners.get_indexer(queries["owner"])[:, None] == owner_codes, np.inf, 0
        )
        for query_coords, candidate_coords in zip(
            np.stack(queries["vector"], axis=1), candidate_axes
        ):
            squared_dists += np.subtract.outer(query_coords, candidate_coords) ** 2
        for _ in range(k):
            nearest = np.arange(len(queries)), squared_dists.argmin(axis=1)
            yield from zip(
                queries["id"],
                candidate_ids[nearest[1]],
                np.sqrt(squared_dists[nearest]),
            )
            squared_dists[nearest] = np.inf


def _search_cells(
    queries: DataFrame, candidates: DataFrame, candidate_salt: Column, k: int
) -> DataFrame:
    """Find each query's ``k`` nearest candidates with a different owner in its assigned cell."""

    def search_cell(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            _compute_nearest(pdf, k), columns=["id", "neighbour", "distance"]
        )

    columns = [*CELL_KEY, "id", "owner", "vector"]
    salted_candidates = candidates.select(
        *columns, candidate_salt.alias("share"), lit(True).alias("is_host")
    )
    return (
        queries.select(*columns, "share", lit(False).alias("is_host"))
        .unionByName(salted_candidates)
        .groupBy(*CELL_KEY, "share")
        .applyInPandas(search_cell, "id string, neighbour string, distance double")
        .where(col("distance") < np.inf)
    )


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return pairs.withColumn("place", rank).where(col("place") <= k)
