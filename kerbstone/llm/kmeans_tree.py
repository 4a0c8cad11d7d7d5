"""Hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from root 0. Leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Split ``sample`` until no leaf has more than ``leaf_size`` distinct vectors."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        children = []
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            n_clusters = min(branching, -(-len(vectors) // leaf_size))
            clusters = _k_means(vectors, n_clusters, rng) if n_clusters > 1 else []
            if len(clusters) == 1:
                clusters = []
            children.append(range(len(centres), len(centres) + len(clusters)))
            centres.extend(cluster.mean(axis=0) for cluster in clusters)
            queue.extend(clusters)
        return cls(np.array(centres), children)

    @property
    def leaves(self) -> list[int]:
        return [node for node, child_ids in enumerate(self.children) if not child_ids]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if not (child_ids := self.children[node]):
                leaves[indices] = node
            elif len(indices):
                nearest = _nearest(
                    vectors[indices], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(
                    (child, indices[nearest == i]) for i, child in enumerate(child_ids)
                )
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the unvisited node with the nearest centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (child_ids := self.children[node]):
                yield node
                continue
            diffs = self.centres[child_ids.start : child_ids.stop] - query
            for entry in zip(np.einsum("ij,ij->i", diffs, diffs).tolist(), child_ids):
                heapq.heappush(queue, entry)


def _k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centres = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        labels = _nearest(vectors, centres)
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
