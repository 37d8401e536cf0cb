"""Test nearest-neighbour search over learned partitions against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpora import make_embeddings_df
from tests.support import assert_rows_equal
from tillworks.llm import graph_router, learned_partitions, queries, vector_blocks


def brute_force_top_k(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        if query_id % query_stride == 0:
            scores = [
                (-math.fsum(map(float.__mul__, query, v)), i)
                for i, v in vectors.items()
            ]
            top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
            rows += [
                (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
            ]
    return rows


def compute_recall(results, ground_truth) -> float:
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(expected_pairs & {(row[0], row[2]) for row in results}) / len(
        expected_pairs
    )


def generate_clustered_vectors(num_vectors: int, num_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(num_clusters, 16))
    return centroids[np.arange(num_vectors) % num_clusters] + 0.25 * rng.normal(
        size=(num_vectors, 16)
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = graph_router.l2_normalize(generate_clustered_vectors(960, 12))
    neighbours = graph_router.build_knn_graph(points)
    partition_ids = graph_router.partition_graph(points, neighbours, 6)
    assert np.bincount(partition_ids).tolist() == [160] * 6
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.95


def test_few_probes_give_high_recall_on_clustered_vectors_with_varying_norms(spark):
    scales = np.random.default_rng(2).uniform(0.7, 1.4, (2000, 1))
    vectors = dict(enumerate((generate_clustered_vectors(2000, 31) * scales).tolist()))
    df = make_embeddings_df(spark, vectors.items())
    index = learned_partitions.build_index(df, sample_size=800)
    query_df = df.filter("vec_id % 20 = 0")
    ground_truth = brute_force_top_k(vectors, 20, 10)

    assert index.partition_rows.sum() == 2000
    estimated_recall = learned_partitions.recall_by_probes(index, query_df, 10)
    results = learned_partitions.search(index, query_df, 10, probes=3).collect()
    assert (
        compute_recall(results, ground_truth) == pytest.approx(estimated_recall[2])
        and estimated_recall[2] > 0.95
    )


def test_probing_all_partitions_is_exact_with_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "QUERIES_PER_TURN", 10)
    points = generate_clustered_vectors(600, 7)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_embeddings_df(spark, vectors.items())
    index = learned_partitions.build_index(df, block_rows=50)
    result_df = learned_partitions.search(
        index, df.filter("vec_id % 10 = 0"), 5, probes=16
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, 10, 5))
    assert index.blocks.selectExpr("max(size(vec_id))").first()[0] < 80


def test_two_level_index_builds_more_partitions_than_one_sample_supports(spark):
    points = generate_clustered_vectors(4500, 97)
    points[1::3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    df = make_embeddings_df(spark, vectors.items())
    index = learned_partitions.build_index(
        df, partitions=96, sample_size=192, block_rows=200
    )
    assert index.partition_rows.sum() == 4500 and 48 < len(index.partition_rows) <= 96

    query_df = df.filter("vec_id % 60 = 0")
    ground_truth = brute_force_top_k(vectors, 60, 10)
    estimated_recall = learned_partitions.recall_by_probes(index, query_df, 10)
    results = learned_partitions.search(index, query_df, 10, probes=12).collect()
    assert (
        compute_recall(results, ground_truth) == pytest.approx(estimated_recall[11])
        and estimated_recall[11] > 0.9
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-1.0], 4: [0.5, 0.0, 9.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 2.0]),
        (3, [7.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = make_embeddings_df(spark, rows)
    result_df = learned_partitions.search(learned_partitions.build_index(df), df, 20)
    assert_rows_equal(result_df, brute_force_top_k(valid_vectors, 1, 20))


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [2.0])])
    empty_index = learned_partitions.build_index(empty_df)
    assert learned_partitions.search(empty_index, single_row_df, 3).collect() == []
    index = learned_partitions.build_index(single_row_df)
    assert learned_partitions.search(index, empty_df, 3).collect() == []
    assert_rows_equal(
        learned_partitions.search(index, single_row_df, 3, probes=1, skip_own=False),
        [(1, 1, 1, 4.0)],
    )


def test_approximate_neighbours_query_meets_recall_target(spark, year):
    vectors = dict(
        spark.read.parquet(f"{year}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    results = queries.approximate_neighbours(spark, year).collect()
    ground_truth = brute_force_top_k(vectors, 20, 20)
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.95
    )
