import numpy as np
import pyarrow as pa
import pytest

from kerbstone.llm import vector_search
from kerbstone.llm.kmeans_tree import KMeansTree
from kerbstone.llm.vector_search import IndexSettings, VectorIndex
from tests.llm.corpus import create_df, add_conflicting_columns

VECTORS_DDL = "vec_id long, embedding array<float>"


def test_meets_recall_probing_subset_of_leaves_and_breaks_ties_by_lowest_id(spark):
    rng = np.random.default_rng(0)
    points = 3 * rng.normal(size=(20, 16))[rng.integers(20, size=3000)]
    points = (points + rng.normal(size=points.shape)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = create_df(spark, enumerate(points), VECTORS_DDL)
    index_settings = IndexSettings(
        4,
        32,
        16_000,
        calibration_queries=60,
        shard_rows=300,
        block_queries=20,
        trips_per_task=200,
    )
    index = VectorIndex(vectors_df, index_settings)
    queries_df = vectors_df.where("vec_id % 10 = 0")

    calibration = index.calibrate(queries_df)
    assert calibration.recall >= 0.95
    assert calibration.visits < len(index.tree.leaves) / 3

    results = sorted(index.search(queries_df).collect())
    hits = 0
    for query_id in range(0, 3000, 10):
        distances = np.sqrt(
            ((points.astype(float) - points[query_id]) ** 2).sum(axis=1)
        )
        expected_ids = [
            i for i in np.argsort(distances, kind="stable")[:11] if i != query_id
        ][:10]
        neighbours = [row for row in results if row.query_id == query_id]
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == sorted(distances[ids])
        assert query_id % 3 or ids == expected_ids
        hits += len(set(ids) & set(expected_ids))
    assert hits / 3000 >= 0.93


def test_routed_batch_size_is_bounded_regardless_of_leaf_size():
    points = np.random.default_rng(0).normal(size=(2000, 64))
    tree = KMeansTree.fit(points, branching=8, leaf_size=16)
    assignments = vector_search._assign_leaves_to_shards(
        [(leaf, 10**9) for leaf in tree.leaves], shard_rows=8192
    )
    queries = pa.record_batch({"vec_id": range(256), "embedding": list(points[:256])})

    routed_batches = list(
        vector_search._route_queries(tree, assignments, len(assignments), 10, [queries])
    )
    assert len(routed_batches) > 1
    assert max(batch.nbytes for batch in routed_batches) < 10 * 2**20
    assert sum(map(len, routed_batches)) == 256 * len(assignments)
    shard_probes = sum(sum(batch["shards"].to_pylist()) for batch in routed_batches)
    assert shard_probes == 256 * assignments[tree.leaves[-1]].shards.stop


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [1, -2]),
        (3, [4, 4]),
        (3, [5, 5]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [-np.inf, 1],
        [1, 1, 1],
    ]
    vectors_df = add_conflicting_columns(
        create_df(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])],
            VECTORS_DDL,
        )
    )
    result_df = VectorIndex(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 5.0),
    ]


def test_empty_index_returns_no_rows_and_rejects_invalid_recall(spark):
    index = VectorIndex(create_df(spark, [], VECTORS_DDL))
    empty_df = create_df(spark, [], VECTORS_DDL)
    assert index.search(empty_df).count() == 0
    with pytest.raises(ValueError):
        index.calibrate(empty_df, recall=1.5)
