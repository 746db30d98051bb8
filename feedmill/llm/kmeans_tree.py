"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, "Scalable Nearest Neighbor Algorithms")."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Leaves are numbered depth first, so nearby leaf ids are close in space."""

    centres: np.ndarray
    children: list[range]
    leaf_numbers: dict[int, int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Build a tree by splitting each node with more than ``leaf_size`` points, unless they are inseparable."""
        rng = np.random.default_rng(seed)
        centroids = [np.zeros(points.shape[1])]
        children = [range(0)]
        leaf_numbers = {}
        stack = [(0, points)]
        while stack:
            node, node_points = stack.pop()
            clusters = _k_means(
                node_points, min(branching, -(-len(node_points) // leaf_size)), rng
            )
            if len(clusters) < 2:
                leaf_numbers[node] = len(leaf_numbers)
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            centroids += [cluster.mean(0) for cluster in clusters]
            children += [range(0)] * len(clusters)
            stack += zip(children[node], clusters)
        return cls(np.array(centroids), children, leaf_numbers)

    @property
    def n_leaves(self) -> int:
        return len(self.leaf_numbers)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self.leaf_numbers:
                leaf_ids[indices] = self.leaf_numbers[node]
            elif len(indices):
                nearest = _distances(
                    points[indices], self.centres[self.children[node]]
                ).argmin(1)
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaf_ids

    def traversals(self, points: np.ndarray) -> Iterator[Iterator[int]]:
        """Return, for each point, a lazy iterator over all leaves in best-bin-first order."""
        squared_norms = (self.centres**2).sum(1)
        return (
            self._best_bins((squared_norms - 2 * self.centres @ point).tolist())
            for point in points
        )

    def _best_bins(self, distances: list[float]) -> Iterator[int]:
        """Descend to a leaf, queueing unexplored branches, then resume from the nearest queued branch."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            while self.children[node]:
                (_, node), *unexplored = sorted(
                    (distances[child], child) for child in self.children[node]
                )
                for branch in unexplored:
                    heapq.heappush(heap, branch)
            yield self.leaf_numbers[node]


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(1) - 2 * points @ centroids.T


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if n_clusters < 2:
        return [points]
    # Sample from distinct points so that duplicates of one point cannot supply every initial centroid.
    _, distinct_indices = np.unique(
        points @ rng.normal(size=points.shape[1]), return_index=True
    )
    centroids = points[rng.permutation(distinct_indices)[:n_clusters]]
    for _ in range(_LLOYD_STEPS):
        labels = _distances(points, centroids).argmin(1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.array([cluster.mean(0) for cluster in clusters])
    return clusters
