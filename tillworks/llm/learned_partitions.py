"""Approximate maximum inner product search over learned partitions.

Routers are fitted on bounded samples (see ``graph_router``). Each row is stored in its most
probable partition. A query probes several of its most probable partitions and reranks the original
vectors in them. The probe count is calibrated against brute-force search to reach a target recall
on any distribution: clustered vectors need few probes, uniformly distributed ones need many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exists, explode, lit, pmod, xxhash64

from tillworks.llm import saved
from tillworks.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    lists,
    make_single_row_batch,
    positions_in_runs,
)
from tillworks.llm.graph_router import Router, HierarchicalRouter
from tillworks.llm.inputs import WIDE_ROW_WRITE_OPTIONS, hash_sample
from tillworks.llm.vector_blocks import (
    Search,
    best,
    finite_vectors,
    to_matrix,
    shape_of,
    search_blocks,
    search_all_blocks,
)
from tillworks.operators.frames import top_per_group
from tillworks.scratch import materialize, temporarily

ROWS_PER_PARTITION = 1000
MIN_PARTITIONS = 16
SAMPLE_ROWS_PER_PARTITION = 16
ROUTES_PER_SLICE = 1 << 19

# Routers hold one weight per partition and dimension and are sent to every task, so cap at 64 MB.
MAX_ROUTER_WEIGHTS = 1 << 23

# Fraction of a query's partitions probed in the first pass to set a score threshold for the rest.
FIRST_PASS_FRACTION = 1 / 8

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, block long"
_MODEL_KIND = "partition index"


@dataclass(frozen=True)
class PartitionIndex:
    """Materialised vector ``blocks``, with row and block counts per partition."""

    router: HierarchicalRouter
    blocks: DataFrame
    partition_rows: np.ndarray
    partition_blocks: np.ndarray

    def save(self, path: str) -> None:
        """Save the index to a new directory that ``load`` can read."""
        spark = self.blocks.sparkSession
        tree = self.router
        routers = pa.Table.from_batches(
            _router_row(region, router)
            for region, router in enumerate((tree.regions, *tree.within), start=-1)
        )
        metadata = {
            "partition_rows": self.partition_rows.tolist(),
            "partition_blocks": self.partition_blocks.tolist(),
        }
        tables = {"blocks": self.blocks, "routers": spark.createDataFrame(routers)}
        saved.write(spark, path, _MODEL_KIND, metadata, tables)


def load(spark: SparkSession, path: str) -> PartitionIndex:
    """Load an index written by ``PartitionIndex.save``."""
    metadata = saved.read_metadata(spark, path, _MODEL_KIND)
    sizes = {name: np.array(values, np.int64) for name, values in metadata.items()}
    root_router, *subrouters = _routers_by_region(
        saved.table(spark, path, "routers")
    ).values()
    blocks_df = saved.table(spark, path, "blocks")
    return PartitionIndex(
        HierarchicalRouter(root_router, tuple(subrouters)), blocks_df, **sizes
    )


def _router_row(region: int, router: Router) -> pa.RecordBatch:
    return make_single_row_batch(
        region=region, weights=router.weights, biases=router.biases
    )


def _routers_by_region(routers_df: DataFrame) -> dict[int, Router]:
    columns = (
        column.to_numpy() for column in routers_df.toArrow().sort_by("region").columns
    )
    return {
        region: Router(weights.reshape(-1, len(biases)), biases)
        for region, weights, biases in zip(*columns)
    }


def _valid_vectors(embeddings: DataFrame) -> DataFrame:
    return finite_vectors(embeddings).filter(
        exists("vector", lambda component: component != 0)
    )


def _assign_partition(router: HierarchicalRouter) -> Column:
    @arrow_udf("long")
    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.place(to_matrix(vectors, router.width)))

    return predict_partition("vector")


def _fit_router_tree(
    vectors_df: DataFrame,
    num_rows: int,
    dim: int,
    num_partitions: int,
    sample_size: int,
) -> HierarchicalRouter:
    """Fit a coarse router on a sample, then subrouters on per-region samples if needed."""

    def max_partitions_for(num_examples: int) -> int:
        return max(1, num_examples // SAMPLE_ROWS_PER_PARTITION)

    id_hash = xxhash64("vec_id")
    num_partitions = min(num_partitions, max_partitions_for(num_rows))
    sample = to_matrix(
        hash_sample(vectors_df, id_hash, sample_size, num_rows).toArrow()["vector"], dim
    )
    fanout = math.ceil(num_partitions / max_partitions_for(len(sample)))
    coarse = HierarchicalRouter.undivided(Router.fit(sample, num_partitions // fanout))
    if fanout == 1:
        return coarse

    def fit_subrouter(rows: pa.Table) -> pa.Table:
        examples = to_matrix(rows.sort_by("draw")["vector"], dim)
        region = rows["region"][0].as_py()
        router = Router.fit(examples, min(fanout, max_partitions_for(len(rows))))
        return pa.table(_router_row(region, router))

    # Downsample first to bound the sort size, even in a region skewed by duplicate vectors.
    downsampled_df = vectors_df.filter(
        pmod(id_hash, lit(num_rows)) < 2 * coarse.partitions * sample_size
    )
    assigned_df = downsampled_df.select(
        "vector", id_hash.alias("draw"), _assign_partition(coarse).alias("region")
    )
    subrouters_df = (
        top_per_group(assigned_df, ["region"], ["draw"], sample_size, "place")
        .groupBy("region")
        .applyInArrow(
            fit_subrouter, "region long, weights array<double>, biases array<double>"
        )
    )
    subrouters = dict(enumerate(coarse.within)) | _routers_by_region(subrouters_df)
    return HierarchicalRouter(coarse.regions, tuple(subrouters.values()))


def build_index(
    embeddings: DataFrame,
    partitions: int | None = None,
    sample_size: int = 8192,
    block_rows: int = 4096,
) -> PartitionIndex:
    """Index every valid ``embedding`` by ``vec_id``; see ``search`` for the validity rules.

    Each router is fitted on at most ``sample_size`` rows and creates at most one partition per 16
    sampled rows. The default is one partition per 1,000 rows, with a minimum of 16 and a cap set by
    ``MAX_ROUTER_WEIGHTS``. A partition with more than ``block_rows`` rows, such as one skewed by
    duplicate vectors, is split into multiple blocks.
    """
    with temporarily(_valid_vectors(embeddings)) as vectors_df:
        num_rows, dim = shape_of(vectors_df)
        num_partitions = partitions or max(
            MIN_PARTITIONS, num_rows // ROWS_PER_PARTITION
        )
        num_partitions = min(num_partitions, max(1, MAX_ROUTER_WEIGHTS // dim))
        router = _fit_router_tree(
            vectors_df, num_rows, dim, num_partitions, sample_size
        )

        assigned_df = vectors_df.withColumn("partition", _assign_partition(router))
        nonempty_partitions, row_counts = (
            assigned_df.groupBy("partition").count().toArrow().columns
        )
        partition_sizes = np.zeros(router.partitions, np.int64)
        partition_sizes[nonempty_partitions.to_numpy()] = row_counts.to_numpy()
        block_counts = -(-partition_sizes // block_rows)

        @arrow_udf("long")
        def assign_block(partition: pa.Array, id_hash: pa.Array) -> pa.Array:
            partition_ids = partition.to_numpy()
            return pa.array(
                sizes_to_offsets(block_counts)[partition_ids]
                + id_hash.to_numpy() % np.maximum(block_counts[partition_ids], 1)
            )

        def pack_block(rows: pa.Table) -> pa.Table:
            ids = rows["vec_id"].to_numpy()
            vectors = to_matrix(rows["vector"], dim)
            return pa.table(
                make_single_row_batch(
                    block=rows["block"][0].as_py(), vec_id=ids, vectors=vectors
                )
            )

        block_id = assign_block("partition", xxhash64("vec_id"))
        blocks_df = (
            assigned_df.select("vec_id", "vector", block_id.alias("block"))
            .groupBy("block")
            .applyInArrow(
                pack_block, "block long, vec_id array<long>, vectors array<double>"
            )
        )
        return PartitionIndex(
            router,
            materialize(blocks_df, WIDE_ROW_WRITE_OPTIONS),
            partition_sizes,
            block_counts,
        )


def search(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    probes: int | None = None,
    skip_own: bool = True,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller ``vec_id``. ``skip_own``
    excludes the row with the query's id. Each query searches ``probes`` partitions (by default the
    fewest whose ``recall_by_probes`` reaches ``recall``), or more if needed for ``k`` candidates.

    Index and query rows are dropped if the id is null, or if the vector is null, zero, or has a
    null or non-finite component. Rows are deduplicated by id, keeping the smallest vector, and
    shorter vectors are zero-padded. Other columns are ignored. The result is empty if there are no
    queries or no candidates.
    """
    if probes is None:
        probes = 1 + int(
            np.searchsorted(recall_by_probes(index, queries, k, skip_own), recall)
        )
    routed_df = materialize(_route_queries(index, _as_queries(queries), k, probes))

    def probe_blocks(df: DataFrame, blocks_column: str) -> DataFrame:
        probes_df = df.select(
            "query_id", "vector", "floor", explode(blocks_column).alias("block")
        )
        return search_blocks(
            probes_df,
            index.blocks,
            _make_reranker(index.router.width, k, skip_own),
            _CANDIDATE_SCHEMA,
        )

    first_pass_df = materialize(best(probe_blocks(routed_df, "first"), k))
    thresholds_df = first_pass_df.filter(col("rank") == k).select(
        "query_id", col("score").alias("floor")
    )
    second_pass_df = probe_blocks(
        routed_df.drop("floor").join(thresholds_df, "query_id"), "rest"
    )
    top_k_df = best(first_pass_df.drop("rank").unionByName(second_pass_df), k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def recall_by_probes(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    sample_size: int = 256,
) -> np.ndarray:
    """Return recall@k when probing 1, 2, ... partitions.

    Ground truth is a brute-force search of the whole index for at most ``sample_size`` queries.
    """
    queries = _as_queries(queries)
    dim = index.router.width
    id_hash = xxhash64("query_id", lit("recall"))
    sample = hash_sample(queries, id_hash, sample_size, queries.count()).toArrow()
    candidates_df = search_all_blocks(
        sample, index.blocks, _make_reranker(dim, k, skip_own), _CANDIDATE_SCHEMA
    )
    ground_truth = best(candidates_df, k).select("query_id", "block").toArrow()

    block_to_partition = np.repeat(
        np.arange(len(index.partition_rows)), index.partition_blocks
    )
    query_ids = ground_truth["query_id"].to_numpy()
    partition_ids = block_to_partition[ground_truth["block"].to_numpy()]
    hits_by_probe = np.zeros(len(index.partition_rows))
    for query_id, query in zip(
        sample["query_id"].to_numpy(), to_matrix(sample["vector"], dim)
    ):
        hits_by_partition = np.bincount(
            partition_ids[query_ids == query_id], minlength=len(hits_by_probe)
        )
        hits_by_probe += hits_by_partition[index.router.ranked(query[None])[0]]
    return (
        hits_by_probe.cumsum() / hits_by_probe.sum()
        if len(ground_truth)
        else np.ones(len(hits_by_probe))
    )


def _as_queries(embeddings: DataFrame) -> DataFrame:
    """Convert valid embeddings to queries; ``floor`` is a lower bound on the k-th best score."""
    initial_threshold = lit(-math.inf).alias("floor")
    return _valid_vectors(embeddings).select(
        col("vec_id").alias("query_id"), "vector", initial_threshold
    )


def _route_queries(
    index: PartitionIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Add the block ids to probe in the first pass (``first``) and second pass (``rest``)."""
    router = index.router
    partition_sizes = index.partition_rows
    block_counts = index.partition_blocks

    def get_block_ids(ranked: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        partitions = ranked[mask]
        starts = np.repeat(
            sizes_to_offsets(block_counts)[partitions], block_counts[partitions]
        )
        block_ids = starts + positions_in_runs(block_counts[partitions])
        return lists(block_ids, (block_counts[ranked] * mask).sum(axis=1))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_rank = np.arange(len(partition_sizes))
        for batch in batches:
            for chunk in pa.table(batch).to_batches(
                max(1, ROUTES_PER_SLICE // len(partition_sizes))
            ):
                ranked = router.ranked(to_matrix(chunk["vector"], router.width))
                rows_before = (
                    partition_sizes[ranked].cumsum(axis=1) - partition_sizes[ranked]
                )
                in_first_pass = (probe_rank < probes * FIRST_PASS_FRACTION) | (
                    rows_before <= k
                )
                in_second_pass = (probe_rank < probes) & ~in_first_pass
                chunk = chunk.append_column(
                    "first", get_block_ids(ranked, in_first_pass)
                )
                yield chunk.append_column("rest", get_block_ids(ranked, in_second_pass))

    schema = "query_id long, vector array<double>, floor double, first array<long>, rest array<long>"
    return queries.mapInArrow(route, schema)


def _make_reranker(dim: int, k: int, skip_own: bool) -> Search:
    """Build a function that finds each query's top ``k`` rows in a block, pruned by ``floor``."""

    def rerank(batches: list[pa.RecordBatch], block: pa.Table) -> Iterator[dict]:
        ids = flatten_lists(block["vec_id"])
        vectors = flatten_lists(block["vectors"]).reshape(-1, dim)
        for batch in batches:
            query_ids = batch["query_id"].to_numpy()
            queries = to_matrix(batch["vector"], dim)
            is_candidate = (query_ids[:, None] != ids) | (not skip_own)
            approx_scores = np.where(is_candidate, queries @ vectors.T, -np.inf)
            kth_score = np.partition(approx_scores, -min(k, len(ids)))[
                :, -min(k, len(ids))
            ]
            # Matrix multiplication may round identical rows differently, so use it only to
            # shortlist. Rescore in a fixed summation order so that duplicate vectors tie exactly.
            tolerance = 1e-11 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
            threshold = np.maximum(kth_score, batch["floor"].to_numpy()) - tolerance
            query_idx, vector_idx = np.nonzero(
                is_candidate & ~(approx_scores < threshold[:, None])
            )
            scores = np.zeros(len(query_idx))
            for query_component, vector_component in zip(queries.T, vectors.T):
                scores += query_component[query_idx] * vector_component[vector_idx]
            ranking = np.lexsort((ids[vector_idx], -scores, query_idx))
            top_k = ranking[positions_in_runs(np.bincount(query_idx)) < k]
            yield {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": ids[vector_idx[top_k]],
                "score": scores[top_k],
                "block": pa.repeat(block["block"][0], len(top_k)),
            }

    return rerank
