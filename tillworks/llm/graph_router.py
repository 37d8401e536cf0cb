"""Learned vector routing, based on Dong et al., "Learning Space Partitions for Nearest Neighbor
Search" (2020): split a sample's k-NN graph into balanced partitions, then fit a classifier to them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillworks.llm.batches import sizes_to_offsets
from tillworks.llm.fitting import minimise_adam

GRAPH_NEIGHBOURS = 12
ROWS_PER_SLICE = 512
SMOOTHING_STEPS = 12
SWAP_STEPS = 12


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length; a query's norm does not affect its inner product ranking."""
    tiny = np.finfo(float).tiny
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)


def build_knn_graph(vectors: np.ndarray) -> np.ndarray:
    """Return each row's top-k neighbour indices by inner product, allowing self-matches."""
    k = min(GRAPH_NEIGHBOURS, len(vectors))
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    neighbours = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), ROWS_PER_SLICE):
        rows = slice(start, start + ROWS_PER_SLICE)
        neighbours[rows] = np.argpartition(scaled[rows] @ scaled.T, -k)[:, -k:]
    return neighbours


def partition_graph(
    points: np.ndarray, neighbours: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign nodes to balanced partitions by recursive bisection, keeping the edge cut small."""
    sources = np.repeat(np.arange(len(points)), neighbours.shape[1])
    edges = np.column_stack([sources, neighbours.ravel()])
    edges = edges[edges[:, 0] != edges[:, 1]]
    return _partition_recursively(
        points, np.vstack([edges, edges[:, ::-1]]), num_partitions
    )


def _partition_recursively(
    points: np.ndarray, edges: np.ndarray, num_partitions: int
) -> np.ndarray:
    partition_ids = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        num_left = num_partitions // 2
        left_mask = _bisect(points, edges, len(points) * num_left // num_partitions)
        for mask, offset, count in (
            (left_mask, 0, num_left),
            (~left_mask, num_left, num_partitions - num_left),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[mask[edges].all(axis=1)]]
            partition_ids[mask] = offset + _partition_recursively(
                points[mask], subgraph_edges, count
            )
    return partition_ids


def _bisect(points: np.ndarray, edges: np.ndarray, size: int) -> np.ndarray:
    """Return a mask selecting ``size`` nodes with few edges to the rest of the graph."""

    def sum_over_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[:, 0], values[edges[:, 1]], len(points))

    # Project onto the principal axis, then average over neighbours to reflect the graph structure.
    centred = points - points.mean(axis=0)
    projection = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
    degree = sum_over_neighbours(np.ones(len(points)))
    for _ in range(SMOOTHING_STEPS):
        projection = (projection + sum_over_neighbours(projection)) / (1 + degree)
    side = np.full(len(points), -1.0)
    side[np.argsort(projection, kind="stable")[:size]] = 1

    # Refine the cut by swapping equal numbers of nodes between sides, highest gain first.
    for _ in range(SWAP_STEPS):
        gain = -side * sum_over_neighbours(side)
        by_gain = np.argsort(-gain, kind="stable")
        outgoing = by_gain[side[by_gain] > 0]
        incoming = by_gain[side[by_gain] < 0][:size]
        num_swaps = (np.count_nonzero(gain[outgoing] + gain[incoming] > 0) + 1) // 2
        side[outgoing[:num_swaps]], side[incoming[:num_swaps]] = -1, 1
    return side > 0


@dataclass(frozen=True)
class Router:
    """A softmax regression that predicts the partitions of a unit vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int) -> Router:
        """Fit on soft labels: the fraction of each row's neighbours in each graph partition."""
        if num_partitions == 1:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        points = l2_normalize(sample)
        neighbours = build_knn_graph(sample)
        partition_ids = partition_graph(points, neighbours, num_partitions)
        soft_labels = np.zeros((len(sample), num_partitions), np.float32)
        for neighbour_ids in neighbours.T:
            soft_labels[np.arange(len(sample)), partition_ids[neighbour_ids]] += (
                1 / neighbours.shape[1]
            )

        mean = points.mean(axis=0)
        std = max(float((points - mean).std()), 1e-9)
        features = np.column_stack([(points - mean) / std, np.ones(len(points))])
        features = features.astype(np.float32)

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            logits = features @ weights
            exp_logits = np.exp(
                np.maximum(logits - logits.max(axis=1, keepdims=True), -30)
            )
            return (
                features.T
                @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
                / len(features)
            )

        params = minimise_adam(
            compute_gradient,
            np.zeros((features.shape[1], num_partitions), np.float32),
            100,
            0.05,
        )
        weights = params[:-1].astype(float) / std
        return cls(weights, params[-1] - mean @ weights)

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        """Return per-partition log probabilities for vectors scaled by ``l2_normalize``."""
        logits = points @ self.weights + self.biases
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class HierarchicalRouter:
    """A two-level router: ``regions`` selects a region, and its ``within`` router a partition.

    Partition ids are consecutive across regions. Two levels support far more partitions than can
    be learned from one sample, and assigning a vector evaluates only two routers.
    """

    regions: Router
    within: tuple[Router, ...]

    @classmethod
    def undivided(cls, regions: Router) -> HierarchicalRouter:
        """Build a router with a single partition per region."""
        single_partition_router = Router(
            np.zeros((len(regions.weights), 1)), np.zeros(1)
        )
        return cls(regions, (single_partition_router,) * len(regions.biases))

    @property
    def width(self) -> int:
        """The required dimension of input vectors."""
        return len(self.regions.weights)

    @property
    def partitions(self) -> int:
        """The total number of partitions across all regions."""
        return sum(len(router.biases) for router in self.within)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition of its most probable region."""
        points = l2_normalize(vectors)
        region_ids = self.regions.log_chances(points).argmax(axis=1)
        partition_ids = sizes_to_offsets(
            [len(router.biases) for router in self.within]
        )[region_ids]
        for region in np.unique(region_ids):
            in_region = region_ids == region
            partition_ids[in_region] += (
                self.within[region].log_chances(points[in_region]).argmax(axis=1)
            )
        return partition_ids

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        points = l2_normalize(vectors)
        levels = zip(self.regions.log_chances(points).T, self.within)
        log_probs = [
            region_log_probs[:, None] + router.log_chances(points)
            for region_log_probs, router in levels
        ]
        return np.argsort(-np.hstack(log_probs), kind="stable")
