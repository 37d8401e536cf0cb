"""Plan Hamming distance searches using the generalised pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into
partitions and assign each a threshold t >= -1 such that sum(t + 1) = max_distance + 1. Any two
fingerprints within max_distance are then within the threshold of at least one partition. Every
such allocation gives exact results, so each fingerprint can use its lowest-cost allocation.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BITS = 64
HISTOGRAM_BITS = 16
PROBES_PER_BATCH = 1 << 18

# Relative cost: a probe shuffles a row, while a candidate only compares one array element.
CANDIDATES_PER_PROBE = 8


def bits_of(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    octets = fingerprints.astype("<u8").view(np.uint8).reshape(-1, BITS // 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def mask_of(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in map(int, bits))


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, distance) for distance in range(threshold + 1))


def partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Choose the partition count. Fewer, wider partitions mean more probes but fewer candidates."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        budgets = np.array_split(range(max_distance + 1), num_partitions)
        num_probes = sum(
            _hamming_ball_size(width, len(budget) - 1) for budget in budgets
        )
        return (
            num_partitions + num_probes
        ) * CANDIDATES_PER_PROBE + num_probes * num_fingerprints / 2**width

    return min(range(1, min(max_distance + 1, BITS) + 1), key=estimate_cost)


def group_correlated(
    cooccurrence: np.ndarray, count: int, num_partitions: int
) -> list[list[int]]:
    """Split the bits into evenly sized, correlated groups using their ``cooccurrence`` counts.

    Each group is seeded with the unassigned bit most correlated with the rest, then greedily adds
    the bit most correlated with its members. This concentrates skew in a few groups, which
    threshold allocation can avoid.
    """
    mean = cooccurrence.diagonal() / count
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence / count - np.outer(mean, mean)) / np.outer(
        std, std
    )
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        group = []
        while len(group) < size:
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def split_into_segments(group: Sequence[int]) -> list[np.ndarray]:
    """Split a bit group into segments narrow enough for exact histograms."""
    return np.array_split(group, math.ceil(len(group) / HISTOGRAM_BITS))


def _segment_values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def shares_by_distance(
    segment: np.ndarray, values: np.ndarray, counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Compute the fraction of fingerprints at each Hamming distance from each segment value."""
    table = np.zeros((1 << len(segment), max_distance + 1), np.float32)
    table[_segment_values(bits_of(values), segment), 0] = counts / counts.sum()
    for bit in range(len(segment)):
        table[:, 1:] += table[np.arange(len(table)) ^ (1 << bit), :-1]
    return table


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's minimum-cost thresholds by dynamic programming over the partitions.

    ``costs[p, row, t + 1]`` is the cost of threshold t in partition p, up to the maximum distance.
    """
    num_partitions, num_rows, num_budgets = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(num_budgets)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    thresholds = np.empty((num_partitions, num_rows), int)
    remaining = np.full(num_rows, num_budgets - 1)
    for partition in range(num_partitions - 1, -1, -1):
        budget = (
            choices[partition - 1][np.arange(num_rows), remaining]
            if partition
            else remaining
        )
        thresholds[partition], remaining = budget - 1, remaining - budget
    return thresholds


@dataclass(frozen=True)
class ProbePlanner:
    """Plans probes from bit ``groups`` and a ``shares_by_distance`` table per group segment."""

    groups: list[list[int]]
    tables: list[list[np.ndarray]]
    fingerprints: int
    max_distance: int

    def costs(self, queries: np.ndarray) -> np.ndarray:
        """Estimate candidate and probe costs for ``allocate_thresholds``.

        Assumes that segments are independent.
        """
        bits = bits_of(queries)
        distances = range(self.max_distance + 1)
        costs = np.zeros((len(self.groups), len(queries), self.max_distance + 2))
        for cost, group, tables in zip(costs, self.groups, self.tables):
            candidate_counts = np.full(
                (len(queries), len(distances)), float(self.fingerprints)
            )
            for segment, table in zip(split_into_segments(group), tables):
                pmf = table[_segment_values(bits, segment)]
                sums = [
                    (candidate_counts[:, d::-1] * pmf[:, : d + 1]).sum(axis=1)
                    for d in distances
                ]
                candidate_counts = np.column_stack(sums)
            probe_counts = np.array(
                [_hamming_ball_size(len(group), d) for d in distances], float
            )
            cost[:, 1:] = candidate_counts + CANDIDATES_PER_PROBE * probe_counts
        return costs

    def probes(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield probe batches as (partition, lookup keys, source query of each key)."""
        for partition, thresholds in enumerate(
            allocate_thresholds(self.costs(queries))
        ):
            group = self.groups[partition]
            for distance in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [mask_of(bits) for bits in itertools.combinations(group, distance)]
                )
                active_queries = queries[thresholds >= distance]
                batch_size = max(1, PROBES_PER_BATCH // max(len(flip_masks), 1))
                for batch in np.split(
                    active_queries, range(batch_size, len(active_queries), batch_size)
                ):
                    keys = (batch[:, None] & mask_of(group)) ^ flip_masks.astype(
                        np.int64
                    )
                    yield partition, keys.ravel(), np.repeat(batch, len(flip_masks))
