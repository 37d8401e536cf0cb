"""Test SimHash fingerprints, threshold allocation and near-duplicate groups against brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import assert_rows_equal, make_df
from tillworks.llm import hamming, pigeonhole, queries, simhash


def reference_simhash(text: str | None, size: int = 3) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def brute_force_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the lowest index in each fingerprint's connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def expected_groups(rows, size: int = 3, max_distance: int = 3) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [reference_simhash(text, size) for _, text in rows]
    groups = brute_force_groups(fingerprints, max_distance)
    return [
        (row[0], value, rows[root][0])
        for row, value, root in zip(rows, fingerprints, groups)
    ]


def make_near_duplicates() -> list[tuple]:
    edited = [
        (10 * i + j, f"{generate_text(i, 400)} edit {j}")
        for i in range(8)
        for j in range(5)
    ]
    return [
        *edited,
        *((100 + i, generate_text(99, 30)) for i in range(30)),
        (200, generate_text(50, 100_000)),
    ]


def test_threshold_allocation_minimizes_cost_of_exact_search():
    costs = np.random.default_rng(1).uniform(size=(3, 50, 5)).cumsum(axis=2)
    valid_allocations = [
        alloc for alloc in itertools.product(range(5), repeat=3) if sum(alloc) == 4
    ]
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda alloc: costs[range(3), row, alloc].sum()
        )


def test_correlated_bits_are_grouped_together():
    bits = np.random.default_rng(1).integers(0, 2, (2000, 64)).astype(float)
    bits[:, 3::8] = bits[:, [3]]
    groups = pigeonhole.group_correlated(bits.T @ bits, len(bits), 4)
    assert set(range(3, 64, 8)) <= set(groups[0]) and sorted(sum(groups, [])) == list(
        range(64)
    )


def test_skewed_partition_is_not_probed():
    skewed_values = np.unique(np.random.default_rng(1).integers(0, 2**48, 3000)) << 16
    groups = [list(range(start, start + 16)) for start in range(0, 64, 16)]

    def build_selectivity_table(group: list[int]) -> np.ndarray:
        histogram = np.unique(
            skewed_values & pigeonhole.mask_of(group), return_counts=True
        )
        return pigeonhole.shares_by_distance(np.array(group), *histogram, 3)

    planner = pigeonhole.ProbePlanner(
        groups,
        [[build_selectivity_table(group)] for group in groups],
        len(skewed_values),
        3,
    )
    hot_key_thresholds, unseen_key_thresholds = pigeonhole.allocate_thresholds(
        planner.costs(np.array([skewed_values[0], 0x1234_5678_9ABC_DEF1]))
    ).T
    assert hot_key_thresholds[0] == -1 and sorted(hot_key_thresholds) == [-1, 0, 0, 1]
    assert unseen_key_thresholds.tolist() == [0, 0, 0, 0]


def test_larger_tables_get_wider_partitions():
    counts = [
        pigeonhole.partition_count(num_rows, 3) for num_rows in (10**3, 10**7, 10**10)
    ]
    assert counts == [4, 3, 2]


def test_clique_is_reduced_to_star_edges():
    src, dst = np.array(list(itertools.combinations(range(5, 105), 2))).T
    nodes, roots = hamming.to_star_edges(src, dst)
    assert nodes.tolist() == list(range(6, 105)) and set(roots) == {5}


@pytest.mark.parametrize(
    ("max_distance", "partitions"), [(3, None), (3, 2), (3, 7), (6, 3), (0, None)]
)
def test_components_match_brute_force_for_chains_and_dense_groups(
    spark, max_distance, partitions
):
    rng, values = np.random.default_rng(1), {0, 2**63, 2**64 - 1}
    for fingerprint in rng.integers(0, 2**64, 40, np.uint64).tolist():
        for num_flips in rng.integers(1, 9, 12):
            fingerprint ^= sum(
                1 << int(bit) for bit in rng.choice(64, num_flips, replace=False)
            )
            values.add(fingerprint)
    values |= {
        2**62 + 12345 + (bits << 20) for bits in rng.integers(0, 2**18, 400).tolist()
    }
    values = sorted(values, key=signed)
    groups = brute_force_groups(values, max_distance)
    expected = [
        (signed(v), signed(values[g]))
        for v, g in zip(values, groups)
        if groups.count(g) > 1
    ]
    fingerprints_df = make_df(
        spark, "fingerprint long", [(signed(value),) for value in values]
    )
    assert_rows_equal(
        hamming.find_connected_components(
            fingerprints_df, max_distance, partitions, tile=16
        ),
        expected,
    )


@pytest.mark.parametrize(("size", "max_distance"), [(3, 3), (5, 1)])
def test_near_duplicate_groups_match_brute_force(spark, size, max_distance):
    rows = [
        *make_near_duplicates(),
        *EDGE_CASE_ROWS,
        (300, "One"),
        (301, "two Words"),
        (302, "four words tie bits"),
    ]
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in expected_groups(rows, size, max_distance)
    ]
    docs_df = make_documents_df(spark, rows, "fingerprint component_id smallest")
    assert_rows_equal(simhash.near_duplicates(docs_df, size, max_distance), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [*make_near_duplicates(), *EDGE_CASE_ROWS, (None, generate_text(99, 30))]
    docs_df = make_documents_df(spark, rows, "fingerprint row smallest identity")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    group_ids = {(group_id,) for *_, group_id in expected_groups(rows)}
    assert deduplicated_df.columns == docs_df.columns
    # Two different texts share doc_id 9004, so it is the representative of two groups.
    assert_rows_equal(deduplicated_df.select("doc_id"), [*group_ids, (9004,)])


def test_empty_input_returns_no_groups(spark):
    empty_df = make_documents_df(spark, [])
    assert simhash.near_duplicates(empty_df).collect() == []
    assert simhash.drop_near_duplicates(empty_df).collect() == []


def test_query_returns_hexadecimal_fingerprints(spark, year):
    rows = (
        spark.read.parquet(f"{year}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, year), expected)
