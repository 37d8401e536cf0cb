"""Test vector-approximation file (VA-file) search against a brute-force baseline."""

from __future__ import annotations

import math

import numpy as np
import pytest
from duckdb import connect

from tests.llm.corpora import make_embeddings_df
from tests.support import assert_rows_equal
from tillworks.llm import approximation_files as files
from tillworks.llm import queries


def brute_force_top_k(
    vectors: dict[int, list[float]], query_stride: int, k: int
) -> list[tuple]:
    def clamp_to_long(value: int) -> int:
        return max(files.SMALLEST_LONG, min(files.LARGEST_LONG, value))

    int_vectors = {
        i: [clamp_to_long(math.floor(1024 * x)) for x in v] for i, v in vectors.items()
    }
    rows = []
    for query_id, query in int_vectors.items():
        if query_id % query_stride == 0:
            scores = [
                (-clamp_to_long(sum(map(int.__mul__, query, v))), i)
                for i, v in int_vectors.items()
            ]
            top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
            rows += [
                (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
            ]
    return rows


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_cell_bounds_contain_exact_scores(bits):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-500, 500, (300, 9))
    query_vectors = rng.integers(-500, 500, (20, 9))
    lower_bounds, upper_bounds = files.CellBounds(
        *files.quantise(vectors, bits)
    ).scores(query_vectors)
    assert (lower_bounds <= query_vectors @ vectors.T).all() and (
        query_vectors @ vectors.T <= upper_bounds
    ).all()


def test_refinement_prunes_most_candidates():
    vectors = (np.random.default_rng(1).normal(size=(5000, 32)) * 200).astype(np.int64)
    upper_bounds = files.CellBounds(*files.quantise(vectors, 8)).scores(vectors[:1])[1][
        0
    ]
    top_ids, _, num_read = files.refine_top_k(
        vectors[0], vectors, np.arange(5000), upper_bounds, 10
    )
    assert top_ids.tolist() == np.argsort(-(vectors @ vectors[0]))[:10].tolist()
    assert num_read < 100


@pytest.mark.parametrize(("bits", "block_rows"), [(8, 70), (2, 4)])
def test_search_is_exact_with_many_ties_and_duplicates(spark, bits, block_rows):
    points = np.random.default_rng(3).integers(-3, 4, (400, 5)) / 1000
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), start=-50))
    df = make_embeddings_df(spark, vectors.items())
    va_file = files.build_approximation_file(df, bits=bits, block_rows=block_rows)
    assert_rows_equal(
        files.search(va_file, df.filter("vec_id % 10 = 0"), 10),
        brute_force_top_k(vectors, 10, 10),
    )


@pytest.mark.parametrize("k", [1, 25])
def test_batched_scans_of_multi_block_stripes_drop_no_rows(spark, monkeypatch, k):
    monkeypatch.setattr(files, "FEWEST_STRIPES", 1)
    monkeypatch.setattr(files, "QUERIES_PER_SCAN", 7)
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(500, 6)).tolist()))
    df = make_embeddings_df(spark, vectors.items())
    result_df = files.search(
        files.build_approximation_file(df, block_rows=20),
        df.filter("vec_id % 10 = 0"),
        k,
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, 10, k))


def test_handles_edge_case_rows_and_scores_exceeding_double_precision_and_long_range(
    spark,
):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [0.0],
        3: [],
        4: [2e6 + 0.001, 0.001],
        5: [2e6, 0.003],
        6: [-1e30, 1.0],
    }
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [math.inf]]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 2.0]),
        (2, [7.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = make_embeddings_df(spark, rows)
    assert_rows_equal(
        files.search(files.build_approximation_file(df), df, 10),
        brute_force_top_k(valid_vectors, 1, 10),
    )


def test_handles_empty_index_and_empty_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        files.search(
            files.build_approximation_file(empty_df), single_row_df, 3
        ).collect()
        == []
    )
    va_file = files.build_approximation_file(single_row_df)
    assert (
        files.search(va_file, empty_df, 3).collect()
        == files.search(va_file, single_row_df, 3).collect()
        == []
    )


def test_exact_neighbours_query_matches_reference_sql(spark, year):
    with connect() as connection:
        connection.read_parquet(f"{year}/embeddings.parquet").create_view("embeddings")
        expected = connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall()
    assert_rows_equal(queries.exact_neighbours(spark, year), expected)
