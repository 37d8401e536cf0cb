"""Tests comparing co-purchase mining and graph algorithms with brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import assert_rows_equal, make_df
from tillworks.analytics import copurchase
from tillworks.operators import graphs


def generate_orders() -> dict[str, set[str]]:
    """Generate small random orders with P1 added to a third, a known bundle, and one huge order."""
    rng = random.Random(3)
    products = ["", "p", "Ａ", "\U0001f9fe", *(f"P{number}" for number in range(12))]
    orders = {f"O{n}": set(rng.sample(products, rng.randint(1, 4))) for n in range(300)}
    for number in range(0, 300, 3):
        orders[f"O{number}"].add("P1")
    for number in range(6):
        orders[f"bundle{number}"] = {"P2", "P3", "P5", "P7", "p"}
    orders["huge"] = {*products, *(f"rare{number}" for number in range(400))}
    return orders


def make_facts_df(spark, orders: dict[str, set[str]]):
    lines = [
        (order_id, product_id, 1)
        for order_id, items in orders.items()
        for product_id in items
    ]
    unsold_lines = [
        ("returned", "P1", 0),
        ("returned", "P2", None),
        ("O0", "unsold", 0),
    ]
    return make_df(
        spark,
        "order_id string, product_id string, quantity bigint",
        lines + unsold_lines,
    )


def count_frequent_itemsets(
    orders: dict[str, set[str]], min_support_count: int
) -> dict[tuple[str, ...], int]:
    item_counts = Counter(
        product_id for items in orders.values() for product_id in items
    )
    pruned_orders = [
        sorted(p for p in items if item_counts[p] >= min_support_count)
        for items in orders.values()
    ]
    itemset_counts = Counter(
        itemset
        for items in pruned_orders
        for size in range(1, 17)
        for itemset in combinations(items, size)
    )
    return {
        itemset: count
        for itemset, count in itemset_counts.items()
        if count >= min_support_count
    }


@pytest.mark.parametrize(("one_order_in", "needed"), [(1000, 5), (20, 16)])
def test_frequent_itemsets_match_brute_force(spark, one_order_in, needed):
    orders = generate_orders()
    expected = [
        ("|".join(itemset), len(itemset), count, count / len(orders))
        for itemset, count in count_frequent_itemsets(orders, needed).items()
    ]
    assert max(size for _, size, _, _ in expected) == (5 if needed == 5 else 2)
    actual_df = copurchase.frequent_itemsets(
        make_facts_df(spark, orders), one_order_in=one_order_in
    )
    assert_rows_equal(actual_df, expected)


def test_pair_counts_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(copurchase, "COUNTERS_PER_TASK", 500)
    monkeypatch.setattr(copurchase, "LINES_PER_TASK", 40)
    orders = generate_orders()
    expected = [
        (*pair, count)
        for pair, count in count_frequent_itemsets(orders, 5).items()
        if len(pair) == 2
    ]
    pairs_df = copurchase.product_pair_affinity(make_facts_df(spark, orders))
    assert_rows_equal(
        pairs_df.select("product_a", "product_b", "pair_orders"), expected
    )


def make_edges_df(spark, edges: list[tuple[str, str, int]]):
    directed_edges_df = make_df(spark, "a string, b string, weight bigint", edges)
    return graphs.symmetrize_edges(directed_edges_df, "a", "b", "weight")


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [f"c{number:03}" for number in range(150)]
    random.Random(1).shuffle(chain)
    star = [("s999", f"s{number:03}", 1) for number in range(100)]
    edges = [(a, b, 1) for a, b in pairwise(chain)] + star + [("x", "", 1)]
    expected = [(node, "c000") for node in chain] + [
        ("x", ""),
        ("", ""),
        ("s999", "s000"),
    ]
    expected += [(leaf, "s000") for _, leaf, _ in star]
    assert_rows_equal(
        graphs.connected_components(make_edges_df(spark, edges)), expected
    )


def test_page_rank_matches_exact_solution_within_tolerance(spark):
    rng = random.Random(2)
    pairs = (
        {(0, leaf) for leaf in range(1, 30)} | set(pairwise(range(29, 60))) | {(60, 61)}
    )
    edges = [(a, b, rng.choice((5, 7, 5000))) for a, b in pairs]
    weights = np.zeros((62, 62))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    transition_matrix = weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(62) - 0.85 * transition_matrix, np.full(62, 0.15 / 62)
    )

    ranks_df = graphs.page_rank(
        make_edges_df(spark, [(str(a), str(b), weight) for a, b, weight in edges])
    )
    actual_rows = sorted(
        (int(node), degree, score) for node, degree, score in ranks_df.collect()
    )
    assert [degree for _, degree, _ in actual_rows] == (weights > 0).sum(
        axis=0
    ).tolist()
    assert [score for _, _, score in actual_rows] == pytest.approx(
        expected_scores, rel=1e-3
    )
