"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is checkpointed to truncate lineage, so losing an executor costs only one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kerbstone.operators.joins import lookup_join
from kerbstone.operators.rows import union_by_name
from kerbstone.session import cached, checkpoint

JUMPS_PER_PASS = 3


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow ``successor`` from each ``node`` to a terminal node, whose successor is null.

    Every successor must also appear as a node. Returns ``node``, its terminal node ``last`` and the
    number of ``hops`` to it; both are null for nodes in or leading into a cycle. Uses pointer
    jumping: each iteration follows the paths computed so far, multiplying the distance covered. An
    unresolved chain always resolves at least its node nearest the end in the next iteration, so an
    iteration that resolves no nodes means only cycles remain.
    """
    paths = edges.selectExpr(
        "node",
        "coalesce(successor, node) AS last",
        "bigint(successor IS NOT NULL) AS hops",
        "successor IS NULL AS done",
    )
    resolved_dfs = []
    pending_count = paths.where("NOT done").count()
    previous_count = None
    while pending_count not in (0, previous_count):
        jump_table = union_by_name([*resolved_dfs, paths]).selectExpr(
            "node AS last", "struct(last, hops, done) AS ahead"
        )
        resolved_dfs.append(paths.where("done"))
        paths = paths.where("NOT done")
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(jump_table, "last", "left").selectExpr(
                "node", "ahead.last", "hops + ahead.hops AS hops", "ahead.done"
            )
        # A checkpoint inherits its plan's size estimate, which the joins raise to a higher power in
        # every iteration. Checkpointing from a materialized cache records the actual size instead.
        with cached(paths) as cached_paths:
            pending_count, previous_count = (
                cached_paths.where("NOT done").count(),
                pending_count,
            )
            paths = checkpoint(cached_paths.select("*"))
    return union_by_name([*resolved_dfs, paths]).selectExpr(
        "node", "if(done, last, NULL) AS last", "if(done, hops, NULL) AS hops"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given undirected ``edges`` (``a``, ``b``).

    The root is the smallest node in a component and has no row of its own. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), using a min aggregate and a join to avoid collecting adjacency lists.
    """
    directed_edges = checkpoint(
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint(_small_star(_large_star(directed_edges)))
    return directed_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every non-root node has one edge, to a root with no outgoing edges."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    out_degree = count_if(col("role") == "node")
    degrees = endpoints.groupBy("id").agg(
        out_degree.alias("as_node"), count("*").alias("links")
    )
    return degrees.where("as_node > 0 AND links > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    root_minima = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, root_minima, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )
