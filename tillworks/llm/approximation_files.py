"""Exact maximum inner product search on integer vectors, using vector-approximation (VA) files.

Based on Weber, Schek and Blott (1998). Each component is quantized to a one-byte grid cell index,
and the cell edges give lower and upper bounds on a vector's score. The paper's distance is the
negated score here, so its lower bound corresponds to this module's upper bound, ``highest``.

1. Filter: each query scans the cells of all blocks to find a score threshold that ``k`` rows are
   guaranteed to reach. Cell indices are compact, so one task scans a *stripe* of several blocks,
   and each query is shuffled once per stripe.
2. Refine: each query reads exact vectors only from blocks that could reach the threshold. Vectors
   are scored in descending order of upper bound until no remaining one could enter the top ``k``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tillworks.llm import saved
from tillworks.llm.batches import flatten_lists, lists, make_single_row_batch
from tillworks.llm.inputs import WIDE_ROW_WRITE_OPTIONS
from tillworks.llm.vector_blocks import (
    best,
    finite_vectors,
    to_matrix,
    shape_of,
    search_blocks,
)
from tillworks.operators.frames import top_per_group
from tillworks.scratch import materialize, temporarily

SMALLEST_LONG, LARGEST_LONG = -(2**63), 2**63 - 1

# Bounds are computed in floating point and widened by a margin well above the rounding error.
ROUNDING = 1e-10

# Blocks per stripe and queries per scan task. Each task holds about as many bytes of queries as
# of cells, which minimizes shuffle size.
ROUNDING_TOLERANCE = 8
QUERIES_PER_SCAN = 8192
FEWEST_STRIPES = 16

_MODEL_KIND = "approximation file"


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index of ``blocks`` whose ``edges`` and ``cells`` approximate their ``vectors``."""

    blocks: DataFrame
    block_count: int
    width: int
    scale: float

    def save(self, folder: str) -> None:
        """Write the index to a new folder that ``load`` can read."""
        metadata = {
            "block_count": self.block_count,
            "width": self.width,
            "scale": self.scale,
        }
        saved.write(
            self.blocks.sparkSession,
            folder,
            _MODEL_KIND,
            metadata,
            {"blocks": self.blocks},
        )


def load(spark: SparkSession, folder: str) -> ApproximationFile:
    """Load an index written by ``ApproximationFile.save``."""
    metadata = saved.read_metadata(spark, folder, _MODEL_KIND)
    return ApproximationFile(saved.table(spark, folder, "blocks"), **metadata)


def _to_fixed_point(embeddings: DataFrame, scale: float) -> DataFrame:
    fixed_point = transform("vector", lambda component: floor(component * scale))
    return finite_vectors(embeddings).withColumn("vector", fixed_point)


def quantise(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-frequency cell edges for each dimension, and each component's cell index."""
    ranks = np.linspace(0, len(vectors) - 1, 2**bits + 1).round().astype(int)
    edges = np.sort(vectors, axis=0)[ranks]
    cells = [
        np.searchsorted(axis[1:-1], values) for axis, values in zip(edges.T, vectors.T)
    ]
    return edges, np.column_stack(cells).astype(np.uint8)


def build_approximation_file(
    embeddings: DataFrame, scale: float = 1024, bits: int = 8, block_rows: int = 8192
) -> ApproximationFile:
    """Index each valid ``embedding`` as ``floor(scale * x)``, with ``bits`` bits per cell index.

    Rows are hash-partitioned by id into blocks of about ``block_rows``, so duplicate vectors are
    distributed evenly.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be between 1 and 8")
    with temporarily(_to_fixed_point(embeddings, scale)) as vectors:
        count, width = shape_of(vectors)
        block_count = max(1, math.ceil(count / block_rows))

        def build_block(rows: pa.Table) -> pa.Table:
            values = to_matrix(rows["vector"], width)
            edges, cells = quantise(values, bits)
            block = rows["block"][0].as_py()
            ids = rows["vec_id"].to_numpy()
            return pa.table(
                make_single_row_batch(
                    block=block,
                    vec_id=ids,
                    edges=edges,
                    cells=cells.tobytes(),
                    vectors=values,
                )
            )

        schema = "block long, vec_id array<long>, edges array<long>, cells binary, vectors array<long>"
        bucketed = vectors.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(block_count))
        )
        blocks = materialize(
            bucketed.groupBy("block").applyInArrow(build_block, schema),
            WIDE_ROW_WRITE_OPTIONS,
        )
    return ApproximationFile(blocks, block_count, width, scale)


class CellBounds:
    """The bounding box of each vector in a block, derived from its quantization cells."""

    def __init__(self, edges: np.ndarray, cells: np.ndarray) -> None:
        edges, axes = edges.astype(float), np.arange(edges.shape[1])
        low = edges[:-1][cells, axes]
        high = edges[1:][cells, axes]
        self._centres = (low + high) / 2
        self._radii = (high - low) / 2 + ROUNDING * np.maximum(
            np.abs(low), np.abs(high)
        )

    @classmethod
    def of(cls, block: pa.Table, width: int) -> CellBounds:
        """Build the bounds from a stored block's edges and cells."""
        cells = np.frombuffer(block["cells"][0].as_buffer(), np.uint8)
        return cls(
            flatten_lists(block["edges"]).reshape(-1, width), cells.reshape(-1, width)
        )

    def scores(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair."""
        queries = queries.astype(float)
        midpoint = queries @ self._centres.T
        margin = np.abs(queries) @ self._radii.T
        limits = float(SMALLEST_LONG), float(LARGEST_LONG)
        return np.clip(midpoint - margin, *limits), np.clip(midpoint + margin, *limits)


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (np.abs(vectors.astype(float)) @ np.abs(query.astype(float))).max() < 2**62:
        return vectors @ query
    unclipped_scores = vectors.astype(object) @ query.astype(object)
    return np.clip(unclipped_scores, SMALLEST_LONG, LARGEST_LONG).astype(np.int64)


def refine_top_k(
    query: np.ndarray, vectors: np.ndarray, ids: np.ndarray, highest: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` ids, their scores, and the number of exact vectors read.

    Vectors whose upper bound in ``highest`` is negative infinity are excluded.
    """
    queue = np.flatnonzero(highest > -np.inf)
    queue = queue[np.argsort(-highest[queue], kind="stable")]
    top_ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    num_read = 0
    while num_read < len(queue) and (
        len(top_ids) < k or highest[queue[num_read]] >= scores[-1]
    ):
        rows = queue[num_read : max(k, num_read + 1 + num_read // 2)]
        num_read += len(rows)
        top_ids = np.concatenate([top_ids, ids[rows]])
        scores = np.concatenate([scores, _exact_scores(vectors[rows], query)])
        top_indices = np.lexsort((top_ids, ~scores))[:k]
        top_ids = top_ids[top_indices]
        scores = scores[top_indices]
    return top_ids, scores, num_read


def search(
    index: ApproximationFile, queries: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's exact top ``k``.

    ``queries`` has ``vec_id`` and ``embedding`` columns and is scaled to match the index. The score
    is the integer inner product, with ties broken by ascending ``vec_id``. ``skip_own`` excludes
    the row with the query's own id. Components and scores are clamped to the 64-bit range.

    In both the index and the queries, rows with a null id, a null vector, or a null or non-finite
    component are dropped. Rows are deduplicated by id, keeping the smallest vector, and shorter
    vectors are zero-padded. Other columns are ignored. The result is empty if there are no queries
    or no candidates.
    """
    width = index.width

    def iter_bounds(batches: list[pa.RecordBatch], block: pa.Table) -> Iterator[tuple]:
        cell_bounds = CellBounds.of(block, width)
        ids = flatten_lists(block["vec_id"])
        for batch in batches:
            lower, upper = cell_bounds.scores(to_matrix(batch["vector"], width))
            if skip_own:
                is_self_match = batch["query_id"].to_numpy()[:, None] == ids
                lower[is_self_match] = upper[is_self_match] = -np.inf
            yield batch, lower, upper

    def scan_stripe(batches: list[pa.RecordBatch], stripe: pa.Table) -> Iterator[dict]:
        top_lower_bounds = [np.full((len(batch), k), -np.inf) for batch in batches]
        block_upper_bounds = [np.empty((len(batch), len(stripe))) for batch in batches]
        for block_idx in range(len(stripe)):
            for i, (_, lower, upper) in enumerate(
                iter_bounds(batches, stripe.slice(block_idx, 1))
            ):
                top_lower_bounds[i][:] = np.partition(
                    np.hstack([top_lower_bounds[i], lower]), -k
                )[:, -k:]
                block_upper_bounds[i][:, block_idx] = upper.max(axis=1)
        for batch, top_lower, block_upper in zip(
            batches, top_lower_bounds, block_upper_bounds
        ):
            is_candidate = block_upper >= top_lower.min(axis=1, keepdims=True)
            blocks = stripe["block"].to_numpy()[is_candidate.nonzero()[1]]
            sizes = is_candidate.sum(axis=1)
            yield {
                "query_id": batch["query_id"],
                "lowest": lists(top_lower.ravel(), np.full(len(batch), k)),
                "block": lists(blocks, sizes),
                "highest": lists(block_upper[is_candidate], sizes),
            }

    def refine_block(batches: list[pa.RecordBatch], block: pa.Table) -> Iterator[dict]:
        ids = flatten_lists(block["vec_id"])
        vectors = flatten_lists(block["vectors"]).reshape(-1, width)
        for batch, _, upper in iter_bounds(batches, block):
            upper[upper < batch["floor"].to_numpy()[:, None]] = -np.inf
            queries_with_bounds = zip(to_matrix(batch["vector"], width), upper)
            top_ids, scores, _ = zip(
                *(
                    refine_top_k(q, vectors, ids, bounds, k)
                    for q, bounds in queries_with_bounds
                )
            )
            yield {
                "query_id": np.repeat(
                    batch["query_id"].to_numpy(), list(map(len, top_ids))
                ),
                "vec_id": np.concatenate(top_ids),
                "score": np.concatenate(scores),
            }

    queries = materialize(
        _to_fixed_point(queries, index.scale).withColumnRenamed("vec_id", "query_id")
    )
    stripe_count = max(
        FEWEST_STRIPES, math.ceil(index.block_count / ROUNDING_TOLERANCE)
    )
    stripe_count = min(stripe_count, index.block_count)
    stripe_ids = explode(sequence(lit(0).cast("long"), lit(stripe_count - 1)))
    replicated_queries = queries.withColumn("stripe", stripe_ids)
    striped_blocks = index.blocks.drop("vectors").withColumn(
        "stripe", col("block") % stripe_count
    )
    schema = (
        "query_id long, lowest array<double>, block array<long>, highest array<double>"
    )
    scan_results = materialize(
        search_blocks(
            replicated_queries,
            striped_blocks,
            scan_stripe,
            schema,
            "stripe",
            QUERIES_PER_SCAN,
        )
    )
    lower_bounds = scan_results.select("query_id", explode("lowest").alias("floor"))
    thresholds = (
        top_per_group(lower_bounds, ["query_id"], ["floor DESC"], k, "place")
        .groupBy("query_id")
        .agg(F.min("floor").alias("floor"))
    )
    candidates = (
        scan_results.join(thresholds, "query_id")
        .select("query_id", "floor", inline(arrays_zip("block", "highest")))
        .filter("highest >= floor")
        .join(queries, "query_id")
        .select("query_id", "vector", "floor", "block")
    )
    matches = search_blocks(
        materialize(candidates),
        index.blocks,
        refine_block,
        "query_id long, vec_id long, score long",
    )
    return best(matches, k).select("query_id", "rank", "vec_id", "score")
