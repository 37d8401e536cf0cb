"""Test that results are unchanged when a group spans many Arrow batches, as on large tables."""

from __future__ import annotations

import pytest

from tests.support import assert_rows_equal, settings
from tillworks.llm import queries

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.approximate_neighbours,
        queries.exact_neighbours,
    ],
)
def test_results_are_independent_of_arrow_batch_size(spark, sample, query):
    expected = query(spark, sample).collect()
    with settings(spark, SMALL_BATCH_CONF):
        assert_rows_equal(query(spark, sample), expected)
