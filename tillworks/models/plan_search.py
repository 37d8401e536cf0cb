"""Dynamic programming for promotion planning, first within each shelf and then across shelves.

Both stages keep only Pareto-optimal plans. Keeping just the best plan per cost bucket bounds the
number of plans. The costs themselves are never rounded, so the budget is never exceeded.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Lets tasks run this module on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHELF_COST_STEPS = 256
CHAIN_COST_STEPS = 4096


def _pareto_frontier(
    bucket: np.ndarray, gain: np.ndarray, max_bucket: int, group: np.ndarray | int = 0
) -> np.ndarray:
    """Return the indices of each group's non-dominated plans, at most one per cost bucket."""
    cell = group * (max_bucket + 1) + bucket.astype(np.int64)
    best_gain = np.full((np.max(group) + 1, max_bucket + 1), -np.inf)
    np.maximum.at(best_gain.ravel(), cell, gain)
    best_gain[:, 1:][
        best_gain[:, 1:] <= np.maximum.accumulate(best_gain, axis=1)[:, :-1]
    ] = np.inf
    frontier = np.flatnonzero(gain >= best_gain.ravel()[cell])
    return frontier[np.unique(cell[frontier], return_index=True)[1]]


def shelf_plans(options: pa.Table, budget: float, slots: int) -> np.ndarray:
    """Return a shelf's Pareto-optimal plans as an ``options`` row index per slot, or -1 if empty.

    ``options`` has one row per product, ``week_no`` and discount depth, sorted by ``product_id``.
    Products are processed sequentially; the state encodes the number of slots used in each week.
    """
    week, option_cost, option_gain = (
        options[name].to_numpy()
        for name in ("week_no", "discount_cost", "incremental_sales")
    )
    place_value = (slots + 1) ** week.astype(np.int64)
    state, cost, gain = np.zeros(1, np.int64), np.zeros(1), np.zeros(1)
    plans = np.full((1, slots * (week.max() + 1)), -1, np.int32)
    product_starts = np.unique(options["product_id"].to_numpy(), return_index=True)[1]
    for rows in np.split(np.arange(len(options)), np.sort(product_starts)[1:]):
        used = state[:, None] // place_value[rows] % (slots + 1)
        parent, choice = np.nonzero(
            (used < slots) & (cost[:, None] + option_cost[rows] <= budget)
        )
        slot, option, n_prev = (
            week[rows[choice]] * slots + used[parent, choice],
            rows[choice],
            len(state),
        )
        state, cost, gain = (
            np.concatenate([prev, prev[parent] + delta[option]])
            for prev, delta in (
                (state, place_value),
                (cost, option_cost),
                (gain, option_gain),
            )
        )
        # A shelf usually gets a small share of the budget, so buckets are finest at low costs.
        frontier = _pareto_frontier(
            np.sqrt(cost / budget) * SHELF_COST_STEPS, gain, SHELF_COST_STEPS, state
        )
        state, cost, gain = state[frontier], cost[frontier], gain[frontier]
        plans = plans[np.concatenate([np.arange(n_prev), parent])[frontier]]
        extended = np.flatnonzero(frontier >= n_prev)
        plans[extended, slot[frontier[extended] - n_prev]] = option[
            frontier[extended] - n_prev
        ]
    return plans[
        _pareto_frontier(
            np.sqrt(cost / budget) * SHELF_COST_STEPS, gain, SHELF_COST_STEPS
        )
    ]


def _candidate_plans(shelves: Sequence[np.ndarray], budget: float) -> list[np.ndarray]:
    """Return the indices of each shelf's plans that could be part of the optimal allocation.

    Uses Lagrangian relaxation: bisect for the smallest cost multiplier at which the per-shelf
    optima fit the budget. No allocation improves on them by more than the multiplier times the
    unspent budget, so plans whose penalised gain is further below their shelf's best are pruned.
    """

    def compute_spend(multiplier: float) -> float:
        return sum(
            costs[np.argmax(gains - multiplier * costs)] for costs, gains in shelves
        )

    low, multiplier = 0.0, 1.0
    while compute_spend(multiplier) > budget:
        multiplier *= 2
    for _ in range(40):
        mid = (low + multiplier) / 2
        low, multiplier = (
            (mid, multiplier) if compute_spend(mid) > budget else (low, mid)
        )
    slack = multiplier * (budget * (1 + 1e-9) - compute_spend(multiplier))
    scores = [gains - multiplier * costs for costs, gains in shelves]
    return [np.flatnonzero(score >= score.max() - slack) for score in scores]


def allocate_budget(shelves: Sequence[np.ndarray], budget: float) -> list[int]:
    """Return the index of the selected plan for each shelf, or -1 for none.

    Each shelf's plans are given as a two-row array of costs and gains.
    """
    shelves = [np.insert(plans, 0, 0, axis=1) for plans in shelves]
    candidates = _candidate_plans(shelves, budget)
    min_costs = [
        costs[plan_idx].min() for (costs, _), plan_idx in zip(shelves, candidates)
    ]
    cost = np.zeros(1)
    gain = np.zeros(1)
    backpointers = []
    for n_done, ((costs, gains), plan_idx) in enumerate(
        zip(shelves, candidates), start=1
    ):
        # Reserve enough budget for the cheapest candidate of every remaining shelf.
        totals = np.add.outer(cost, costs[plan_idx])
        parent, choice = np.nonzero(
            totals <= max(budget - sum(min_costs[n_done:]), totals.min())
        )
        cost = totals[parent, choice]
        gain = gain[parent] + gains[plan_idx[choice]]
        bucket = (cost - cost.min()) / (np.ptp(cost) or 1) * CHAIN_COST_STEPS
        frontier = _pareto_frontier(bucket, gain, CHAIN_COST_STEPS)
        cost, gain = cost[frontier], gain[frontier]
        backpointers.append((parent[frontier], plan_idx[choice[frontier]] - 1))
    best_idx, allocation = gain.argmax(), []
    for parent, plan in reversed(backpointers):
        allocation.insert(0, int(plan[best_idx]))
        best_idx = parent[best_idx]
    return allocation
