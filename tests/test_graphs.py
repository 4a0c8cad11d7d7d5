"""Tests for graph traversal and nearest-neighbour search against brute-force results."""

from random import Random

import numpy as np
import pytest

from kerbstone.operators.graphs import find_chain_ends, connected_components
from kerbstone.operators.neighbours import nearest_neighbours
from tests.builders import collect_rows


def test_find_chain_ends_handles_long_chains_fan_in_and_cycles(spark):
    long_chain = {node: node + 1 for node in range(130)} | {130: None}
    fan_in = dict.fromkeys(range(200, 260), 64)
    cycles = {300: 300, 301: 302, 302: 303, 303: 301, 304: 301, 305: 304}
    successors = long_chain | fan_in | cycles | {400: None}

    expected = []
    for start in successors:
        node, hops = start, 0
        while successors[node] is not None and hops <= len(successors):
            node, hops = successors[node], hops + 1
        expected.append(
            (start, node, hops) if successors[node] is None else (start, None, None)
        )
    edges_df = spark.createDataFrame(
        list(successors.items()), "node int, successor int"
    )
    chain_ends_df = find_chain_ends(edges_df)
    assert collect_rows(chain_ends_df) == expected
    assert (
        int(chain_ends_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        < 2**64
    )


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = Random(3)
    path = rng.sample(range(100), 100)
    edges = (
        list(zip(path, path[1:]))
        + [(199, leaf) for leaf in range(100, 160)]
        + [(500, 500)]
    )
    edges += [(rng.randint(200, 320), rng.randint(200, 320)) for _ in range(90)]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_rows(connected_components(spark.createDataFrame(edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 6000], ids=["one_page", "several_pages"]
)
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "kerbstone.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    rng = np.random.default_rng(4)
    specs = [("wide", f"owner{i % 9}", rng.normal(size=3)) for i in range(700)]
    specs += [("wide", "copier", np.zeros(3))] * 300
    specs += [("wide", "loner", 9 + rng.normal(size=3) / 99) for _ in range(60)]
    specs += [("tied", f"owner{i % 2}", np.ones(3)) for i in range(50)]
    specs += [("few", f"owner{i % 2}", rng.normal(size=3)) for i in range(3)]
    specs += [("alone", "owner0", rng.normal(size=3)) for _ in range(40)]
    points = [
        (f"{i:04d}", group, owner, vector.tolist(), i % 7 > 0)
        for i, (group, owner, vector) in enumerate(specs)
    ]
    schema = "id string, group string, owner string, vector array<double>, is_candidate boolean"
    points_df = spark.createDataFrame(points, schema).selectExpr(
        "*", "slice(vector, 1, 2) AS guide"
    )
    actual = nearest_neighbours(points_df, k=3, cell_size=16)
    actual = collect_rows(actual, "id", "place", "neighbour", "distance")

    ids, groups, owners, vectors, is_candidate = map(np.array, zip(*points))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[
        (groups[:, None] != groups) | (owners[:, None] == owners) | ~is_candidate
    ] = np.inf
    nearest = np.sort(distances)[:, :3]
    assert [row[:2] for row in actual] == [
        (ids[i], n + 1) for i, n in np.argwhere(nearest < np.inf)
    ]
    assert [row[3] for row in actual] == pytest.approx(nearest[nearest < np.inf])
    assert all(
        distances[int(a), int(b)] == pytest.approx(distance)
        for a, _, b, distance in actual
    )
    assert len({(a, b) for a, _, b, _ in actual}) == len(actual)
