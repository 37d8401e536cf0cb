"""Helpers shared by both vector searches: validation, query routing and top-k merging.

An index is a stored table of *blocks*, each a single row with a bounded number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall, isnotnull, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.batches import (
    flatten_lists,
    list_sizes,
    positions_in_runs,
    iter_single_row_batches,
)
from tillworks.llm.turns import salted_cogroup
from tillworks.operators.frames import keep_first, top_per_group

QUERIES_PER_TURN = 2048
QUERIES_PER_SLICE = 128

# Takes small query batches and the blocks to search, and yields dicts of result columns.
Search = Callable[[list[pa.RecordBatch], pa.Table], Iterator[dict]]


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` as a ``vector`` of doubles.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite. Rows
    are then deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return keep_first(
        vectors.where(isnotnull("vec_id") & is_finite), ["vec_id"], ["vector"]
    )


def shape_of(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the maximum vector length (at least 1)."""
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, width or 1


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width``.

    Zero padding does not affect inner products.
    """
    values = flatten_lists(vectors)
    sizes = list_sizes(vectors)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), max(width, sizes.max())), values.dtype)
    matrix[np.repeat(np.arange(len(sizes)), sizes), positions_in_runs(sizes)] = values
    return matrix[:, :width]


def search_blocks(
    probes: DataFrame,
    blocks: DataFrame,
    search: Search,
    schema: str,
    key: str = "block",
    per_turn: int | None = None,
) -> DataFrame:
    """Route each ``query_id`` to the blocks matching its ``key`` and return the search results.

    To handle skew, a block with many queries is replicated. Each replica processes about
    ``per_turn`` queries (default ``QUERIES_PER_TURN``) in its own task.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_group(queries: pa.Table, block: pa.Table) -> pa.Table:
        results = (
            search(queries.to_batches(QUERIES_PER_SLICE), block) if len(block) else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(columns, arrow_schema) for columns in results],
            arrow_schema,
        )

    cogrouped = salted_cogroup(
        probes, blocks, key, "query_id", per_turn or QUERIES_PER_TURN
    )
    return cogrouped.applyInArrow(search_group, schema)


def search_all_blocks(
    queries: pa.Table, blocks: DataFrame, search: Search, schema: str
) -> DataFrame:
    """Search every block without a shuffle by sending the small query table to each task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_row_batches(batches):
            for columns in search(
                queries.to_batches(QUERIES_PER_SLICE), pa.table(block)
            ):
                yield pa.record_batch(columns, arrow_schema)

    return blocks.mapInArrow(search_partition, schema)


def best(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` by score with their ``rank``, breaking ties by smaller id."""
    return top_per_group(candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank")
