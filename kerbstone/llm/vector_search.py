"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

A k-means tree is fitted to a bounded sample, and every vector is assigned to a leaf. Adjacent
leaves are packed into shards of bounded size. A query probes leaves in best-bin-first order and is
routed only to their shards. The probe count is calibrated by increasing it until a sample of the
queries reaches the target recall.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    row_number,
    size,
    xxhash64,
)

from kerbstone.llm.frames import sample_by_hash
from kerbstone.llm.kmeans_tree import KMeansTree
from kerbstone.operators.joins import broadcast_if_small
from kerbstone.operators.rows import collect_bounded
from kerbstone.session import checkpoint

PROBE_GROWTH_FACTOR = 1.1
MIN_SAMPLES_PER_LEAF = 16

_ROUTE_SCHEMA = (
    "first int, shards int, query_id long, query array<double>, leaves array<int>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_QUERIES_PER_BATCH = 256
_ROUTED_VALUES_PER_BATCH = 2**20


@dataclass(frozen=True)
class IndexSettings:
    """Tree parameters and limits on the data collected to the driver or held by one task."""

    branching: int = 16
    # Target vectors per leaf. Leaves are larger if the sample is too small for that many leaves.
    leaf_rows: int = 64
    # Maximum number of vector components in the training sample, which also bounds the tree size.
    sample_values: int = 2**22
    calibration_queries: int = 256
    shard_rows: int = 8192
    block_queries: int = 8192
    # Target number of (query, shard) pairs per task; a query is replicated to each shard it probes.
    trips_per_task: int = 2**17


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the recall measured against an exact search."""

    visits: int
    recall: float


class VectorIndex:
    """A nearest neighbour index over the ``vec_id`` and ``embedding`` columns of ``vectors``.

    Rows are dropped if the id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one. Rows are deduplicated by id, keeping
    the smallest vector. The same rules apply to queries. An empty index returns no results.
    Other columns are ignored.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        self.settings = settings
        dim_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("length"))
            .count()
        )
        self.dimensions, num_vectors = dim_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_df = checkpoint(self._conforming(vectors))
        tree = self.tree = self._fit(valid_df, num_vectors)

        def assign_leaves(embeddings: pa.Array) -> pa.Array:
            return pa.array(tree.assign(_to_matrix(embeddings)))

        assigned_df = checkpoint(
            valid_df.withColumn("leaf", arrow_udf(assign_leaves, "int")("embedding"))
        )
        leaf_sizes = sorted(
            collect_bounded(
                assigned_df.groupBy("leaf").count(), len(tree.leaves), "leaves"
            )
        )
        self._homes = _assign_leaves_to_shards(leaf_sizes, settings.shard_rows)
        self._rows = _with_shards(assigned_df, self._homes)

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query, excluding its own id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``.
        Ties go to the smaller id. A query probes more leaves than calibrated if needed to reach
        ``k`` candidates, so it gets fewer results only if the index has too few vectors.
        """
        queries = checkpoint(self._conforming(queries))
        neighbours_df = self._nearest(
            queries, k, self.calibrate(queries, k, recall).visits
        )
        return neighbours_df.select("query_id", "rank", "vec_id", "score")

    def calibrate(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> Calibration:
        """Increase the probe count until sampled recall minus two standard errors meets ``recall``."""
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        hash_ordered_df = self._conforming(queries).orderBy(xxhash64("vec_id"))
        sample_df = checkpoint(hash_ordered_df.limit(self.settings.calibration_queries))
        true_leaves = defaultdict(list)
        for row in self._nearest(sample_df, k, len(self._homes)).collect():
            true_leaves[row.query_id].append(row.leaf)

        true_leaf_ranks = []
        for query in sample_df.collect():
            probe_order = _iter_probe_leaves(
                self.tree, self._homes, np.array(query.embedding)
            )
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(probe_order, 1)}
            if leaves := true_leaves[query.vec_id]:
                true_leaf_ranks.append(
                    np.array([rank_by_leaf[leaf] for leaf in leaves])
                )
        visits = 1
        while True:
            recalls = np.array(
                [np.mean(ranks <= visits) for ranks in true_leaf_ranks] or [1.0]
            )
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * PROBE_GROWTH_FACTOR)

    def _conforming(self, vectors: DataFrame) -> DataFrame:
        valid_df = _filter_valid_vectors(vectors).where(
            size("embedding") == self.dimensions
        )
        return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def _fit(self, vectors: DataFrame, num_vectors: int) -> KMeansTree:
        if not num_vectors:
            return KMeansTree(np.zeros((1, self.dimensions)), [range(0)])
        max_samples = max(1, self.settings.sample_values // self.dimensions)
        sample_df = sample_by_hash(vectors.select("embedding"), max_samples)
        sample = (
            sample_df.withColumn("luck", xxhash64("embedding"))
            .toArrow()
            .sort_by("luck")
        )
        leaf_size = max(
            MIN_SAMPLES_PER_LEAF, self.settings.leaf_rows * len(sample) // num_vectors
        )
        return KMeansTree.fit(
            _to_matrix(sample["embedding"]), self.settings.branching, leaf_size
        )

    def _nearest(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Probe ``visits`` leaves per query, cogrouping each shard with bounded query blocks."""
        route = partial(_route_queries, self.tree, self._homes, visits, k)
        routed_df = checkpoint(
            self._spread(queries, visits).mapInArrow(route, _ROUTE_SCHEMA)
        )
        num_blocks = ceil(count("*") / self.settings.block_queries).alias("blocks")
        block_counts_df = broadcast_if_small(routed_df.groupBy("first").agg(num_blocks))
        query_blocks_df = routed_df.join(block_counts_df, "first").selectExpr(
            "explode(sequence(first, first + shards - 1)) AS shard",
            "pmod(xxhash64(query_id), blocks) AS block",
            "query_id",
            "query",
            "leaves",
        )
        replicated_df = self._rows.join(
            block_counts_df.toDF("first", "copies"), "first"
        ).selectExpr(
            "home",
            "explode(sequence(0L, copies - 1)) AS copy",
            "vec_id",
            "embedding",
            "leaf",
        )
        candidates_df = (
            query_blocks_df.groupBy("shard", "block")
            .cogroup(replicated_df.groupBy("home", "copy"))
            .applyInArrow(
                lambda block, shard: _scan_shard(block, shard, k), _RESULT_SCHEMA
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates_df.withColumn("rank", rank).where(col("rank") <= k)

    def _spread(self, queries: DataFrame, visits: int) -> DataFrame:
        """Repartition queries for their estimated shard fan-out, which grows with the index."""
        num_shards = max(
            (location.shards.stop for location in self._homes.values()), default=0
        )
        num_queries = queries.count()
        fan_out = num_queries * num_shards * min(1, visits / max(1, len(self._homes)))
        num_tasks = min(
            num_queries,
            math.ceil(max(num_queries, fan_out) / self.settings.trips_per_task),
        )
        return queries.repartition(max(1, num_tasks), "vec_id")


@dataclass(frozen=True)
class _LeafLocation:
    """A leaf's row count and the shards that store its vectors."""

    rows: int
    shards: range


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )


def _assign_leaves_to_shards(
    leaf_sizes: Iterable[tuple[int, int]], shard_rows: int
) -> dict[int, _LeafLocation]:
    """Pack consecutive leaves into shards, splitting an oversized leaf across dedicated shards."""
    locations, shard, used_rows = {}, 0, 0
    for leaf, num_rows in leaf_sizes:
        if used_rows and used_rows + num_rows > shard_rows:
            shard, used_rows = shard + 1, 0
        locations[leaf] = _LeafLocation(
            num_rows, range(shard, shard + math.ceil(num_rows / shard_rows))
        )
        shard = locations[leaf].shards[-1]
        used_rows = used_rows + num_rows
    return locations


def _with_shards(assigned_df: DataFrame, homes: dict[int, _LeafLocation]) -> DataFrame:
    """Add each vector's shard id as ``home``, using a broadcast table with one row per leaf."""
    ranges = [
        (leaf, location.shards.start, len(location.shards))
        for leaf, location in homes.items()
    ]
    table = pa.table(
        list(np.array(ranges, np.int32).reshape(-1, 3).T), ["leaf", "first", "shards"]
    )
    layout_df = broadcast(assigned_df.sparkSession.createDataFrame(table))
    shard_id = expr("first + pmod(hash(vec_id), shards)")
    return assigned_df.join(layout_df, "leaf").withColumn("home", shard_id)


def _iter_probe_leaves(
    tree: KMeansTree, homes: dict[int, _LeafLocation], query: np.ndarray
) -> Iterator[int]:
    return (leaf for leaf in tree.best_bin_first(query) if leaf in homes)


def _route_queries(
    tree: KMeansTree,
    homes: dict[int, _LeafLocation],
    visits: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard range, listing the leaves to probe in that range.

    One row covers all shards of an oversized leaf, so a query's route is bounded by the tree size.
    """

    def build_route(query: np.ndarray) -> dict[range, list[int]]:
        route, num_candidates = defaultdict(list), 0
        for num_probed, leaf in enumerate(_iter_probe_leaves(tree, homes, query), 1):
            route[homes[leaf].shards].append(leaf)
            num_candidates += homes[leaf].rows
            if num_probed >= visits and num_candidates > k:
                break
        return route

    for batch in batches:
        route_entries, num_values = [], 0
        for row_index, query in enumerate(_to_matrix(batch["embedding"])):
            for shards, leaves in build_route(query).items():
                route_entries.append((row_index, shards, leaves))
                num_values += len(query) + len(leaves)
                if num_values >= _ROUTED_VALUES_PER_BATCH:
                    yield _build_route_batch(batch, route_entries)
                    route_entries, num_values = [], 0
        if route_entries:
            yield _build_route_batch(batch, route_entries)


def _build_route_batch(
    queries: pa.RecordBatch, route_entries: list[tuple[int, range, list[int]]]
) -> pa.RecordBatch:
    row_indices, shard_ranges, leaves = zip(*route_entries)
    routed_queries = queries.take(pa.array(row_indices))
    return pa.record_batch(
        {
            "first": pa.array([shards.start for shards in shard_ranges], pa.int32()),
            "shards": pa.array([len(shards) for shards in shard_ranges], pa.int32()),
            "query_id": routed_queries["vec_id"],
            "query": routed_queries["embedding"].cast(pa.list_(pa.float64())),
            "leaves": pa.array(leaves, pa.list_(pa.int32())),
        }
    )


def _scan_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours within the leaves it probes in this shard."""
    results = {"query_id": [], "row": [], "score": []}
    shard = shard.sort_by("leaf")
    if len(queries) and len(shard):
        vectors = _to_matrix(shard["embedding"])
        ids = shard["vec_id"].to_numpy()
        leaves = shard["leaf"].to_numpy()
        for batch in queries.combine_chunks().to_batches(_QUERIES_PER_BATCH):
            query_vectors = _to_matrix(batch["query"])
            approx_sq_dists, tolerance = _approx_squared_distances(
                query_vectors, batch["leaves"], vectors, leaves
            )
            for query_id, query, sq_dists in zip(
                batch["query_id"].to_pylist(), query_vectors, approx_sq_dists
            ):
                candidates = np.flatnonzero(np.isfinite(sq_dists) & (ids != query_id))
                if len(candidates) > k:
                    candidates = candidates[
                        sq_dists[candidates]
                        <= np.partition(sq_dists[candidates], k - 1)[k - 1] + tolerance
                    ]
                exact_dists = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
                top_k = np.lexsort((ids[candidates], exact_dists))[:k]
                results["query_id"] += [query_id] * len(top_k)
                results["row"] += candidates[top_k].tolist()
                results["score"] += exact_dists[top_k].tolist()
    row_indices = pa.array(results["row"], pa.int64())
    return pa.table(
        {
            "query_id": pa.array(results["query_id"], pa.int64()),
            "vec_id": shard["vec_id"].take(row_indices),
            "score": pa.array(results["score"], pa.float64()),
            "leaf": shard["leaf"].take(row_indices),
        }
    )


def _approx_squared_distances(
    queries: np.ndarray,
    probed_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Return squared distances (infinite outside the probed leaves) and a rounding error bound."""
    sq_dists = np.full((len(queries), len(vectors)), np.inf)
    query_sq_norms = (queries**2).sum(axis=1)
    sq_norms = (vectors**2).sum(axis=1)
    leaf_ids = probed_leaves.flatten().to_numpy()
    query_indices = np.repeat(
        np.arange(len(queries)), probed_leaves.value_lengths().to_numpy()
    )
    for leaf in np.unique(leaf_ids):
        query_rows = query_indices[leaf_ids == leaf]
        leaf_rows = slice(*leaves.searchsorted([leaf, leaf + 1]))
        dot_products = queries[query_rows] @ vectors[leaf_rows].T
        sq_dists[query_rows, leaf_rows] = (
            query_sq_norms[query_rows, None] + sq_norms[leaf_rows] - 2 * dot_products
        )
    relative_error = 8 * queries.shape[1] * np.finfo(float).eps
    return sq_dists, relative_error * (query_sq_norms.max() + sq_norms.max())


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)
