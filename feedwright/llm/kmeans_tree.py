"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from feedwright.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_LLOYD_STEPS = 12


@dataclass
class Node:
    """A tree node. Leaves store their id in `leaf`; internal nodes store their children and one centroid per child."""

    leaf: int = -1
    children: list["Node"] = field(default_factory=list)
    centres: np.ndarray | None = None
    squared_norms: np.ndarray | None = None

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each unit vector to each centroid."""
        return 1 + self.squared_norms - 2 * (points @ self.centres.T)


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with leaves numbered depth-first, so that leaves with nearby ids tend to be close in space."""

    root: Node
    leaves: int

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> "KMeansTree":
        """Build a tree by splitting nodes until each has at most `leaf_points` points or only indistinguishable ones."""
        rng = np.random.default_rng(seed)
        root = Node()
        n_leaves = 0
        stack = [(root, np.unique(points, axis=0))]
        while stack:
            node, node_points = stack.pop()
            clusters = _split(
                node,
                node_points,
                min(branching, -(-len(node_points) // leaf_points)),
                rng,
            )
            if len(clusters) > 1:
                node.children = [Node() for _ in clusters]
                stack += zip(node.children, clusters)
            else:
                node.leaf, n_leaves = n_leaves, n_leaves + 1
        return cls(root, n_leaves)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if not node.children:
                leaf_ids[indices] = node.leaf
            elif len(indices):
                nearest = node.distances(points[indices]).argmin(axis=1)
                stack += (
                    (child, indices[nearest == i])
                    for i, child in enumerate(node.children)
                )
        return leaf_ids

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Descend greedily to a leaf, push the skipped branches onto a priority queue, then resume from the nearest one.
        """
        heap, counter = [(0.0, 0, self.root)], 0
        while heap:
            node = heapq.heappop(heap)[-1]
            while node.children:
                distances = node.distances(point)
                nearest = node.children[distances.argmin()]
                for distance, child in zip(distances.tolist(), node.children):
                    if child is not nearest:
                        heapq.heappush(heap, (distance, counter := counter + 1, child))
                node = nearest
            yield node.leaf


def _split(
    node: Node, points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm, store the centroids on `node` and return the points of each cluster."""
    if n_clusters < 2:
        return [points]
    clusters = list(points[rng.choice(len(points), n_clusters, replace=False), None])
    for step in range(_LLOYD_STEPS + 1):
        if step:
            nearest = node.distances(points).argmin(axis=1)
            clusters = [
                points[nearest == cluster_id] for cluster_id in np.unique(nearest)
            ]
        node.centres = np.array([cluster.mean(axis=0) for cluster in clusters])
        node.squared_norms = (node.centres**2).sum(axis=1)
    return clusters
