"""Find exact connected components of 64-bit fingerprints under a Hamming distance threshold.

``pigeonhole`` plans which keys each fingerprint probes. Spark joins the probes to buckets of
fingerprints, and tasks verify the candidates. Only bounded statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillworks.llm import pigeonhole
from tillworks.llm.batches import flatten_lists, list_sizes, slice_by_size
from tillworks.llm.pigeonhole import (
    BITS,
    ProbePlanner,
    bits_of,
    mask_of,
    split_into_segments,
)
from tillworks.operators.graphs import connected_components
from tillworks.scratch import materialize

CANDIDATES_PER_SLICE = 1 << 20


def find_connected_components(
    fingerprints: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    tile: int = 256,
) -> DataFrame:
    """Label each ``fingerprint`` that has a neighbour with the minimum of its ``component``.

    ``fingerprints`` is a materialized table of distinct longs. ``num_partitions`` is the number of
    bit partitions, derived from the row count by default; it affects cost but never the result.
    Skewed buckets are salted into tiles of about ``tile`` fingerprints, and each probe is
    replicated to every tile of its bucket.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    row_count = fingerprints.count()
    if not row_count:
        return fingerprints.withColumn("component", col("fingerprint"))
    num_partitions = num_partitions or pigeonhole.partition_count(
        row_count, max_distance
    )
    planner = _build_probe_planner(
        fingerprints, row_count, max_distance, num_partitions
    )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, keys, queries in planner.probes(
                batch["fingerprint"].to_numpy()
            ):
                partition_ids = np.full(len(keys), partition_id, np.int32)
                yield pa.record_batch(
                    {"part": partition_ids, "key": keys, "query": queries}
                )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = list_sizes(batch["members"])
            for row_slice in slice_by_size(sizes, CANDIDATES_PER_SLICE):
                queries = np.repeat(
                    batch["query"][row_slice].to_numpy(), sizes[row_slice]
                )
                candidates = flatten_lists(batch["members"][row_slice])
                is_match = (
                    np.bitwise_count((queries ^ candidates).view(np.uint64))
                    <= max_distance
                )
                nodes, roots = to_star_edges(queries[is_match], candidates[is_match])
                yield pa.record_batch({"node": nodes, "neighbor": roots})

    bucket_keys = ["part", "key"]
    keyed_df = _explode_segment_keys(
        fingerprints, [mask_of(group) for group in planner.groups]
    )
    skewed_buckets = keyed_df.groupBy(*bucket_keys).agg(
        ceil(count("*") / tile).alias("tiles")
    )
    skewed_buckets = materialize(skewed_buckets.filter("tiles > 1"))
    num_tiles = coalesce("tiles", lit(1))
    index = (
        keyed_df.join(skewed_buckets, bucket_keys, "left")
        .groupBy(*bucket_keys, pmod(xxhash64("fingerprint"), num_tiles).alias("tile"))
        .agg(
            collect_list("fingerprint").alias("members"),
            F.min("fingerprint").alias("lowest"),
        )
    )
    # Each fingerprint finds all its neighbours, so only the larger of a pair must emit the edge.
    edges = (
        fingerprints.mapInArrow(generate_probes, "part int, key long, query long")
        .join(skewed_buckets, bucket_keys, "left")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .join(index, [*bucket_keys, "tile"])
        .filter("query > lowest")
        .select("query", "members")
        .mapInArrow(verify_candidates, "node long, neighbor long")
    )
    return connected_components(materialize(edges.distinct())).toDF(
        "fingerprint", "component"
    )


def to_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one from each non-root node to the smallest node in its component.

    This preserves connectivity, but a dense component needs one edge per node instead of per pair.
    """
    nodes, edges = np.unique(np.stack([sources, targets]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
    non_root = root != np.arange(len(nodes))
    return nodes[non_root], nodes[root[non_root]]


def _explode_segment_keys(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    keys = array(*[col("fingerprint").bitwiseAND(mask) for mask in masks])
    return fingerprints.select("fingerprint", posexplode(keys).alias("part", "key"))


def _build_probe_planner(
    fingerprints: DataFrame, row_count: int, max_distance: int, num_partitions: int
) -> ProbePlanner:
    """Build a probe planner from statistics over all fingerprints.

    Collects a 64 x 64 bit co-occurrence matrix and at most 2^16 counts per segment.
    """

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((BITS, BITS))
        for batch in batches:
            bits = bits_of(batch["fingerprint"].to_numpy()).astype(float)
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {"pair": np.arange(BITS**2), "together": cooccurrence.ravel()}
        )

    pair_counts = fingerprints.mapInArrow(count_bit_pairs, "pair long, together double")
    cooccurrence = (
        pair_counts.groupBy("pair")
        .sum("together")
        .toArrow()
        .sort_by("pair")[1]
        .to_numpy()
    )
    groups = pigeonhole.group_correlated(
        cooccurrence.reshape(BITS, BITS), row_count, num_partitions
    )

    masks = [
        mask_of(segment) for group in groups for segment in split_into_segments(group)
    ]
    histograms = (
        _explode_segment_keys(fingerprints, masks)
        .groupBy("part", "key")
        .count()
        .toArrow()
    )
    segment_ids, keys, counts = (column.to_numpy() for column in histograms.columns)

    def build_distance_table(segment: np.ndarray) -> np.ndarray:
        in_segment = segment_ids == masks.index(mask_of(segment))
        return pigeonhole.shares_by_distance(
            segment, keys[in_segment], counts[in_segment], max_distance
        )

    tables = [
        list(map(build_distance_table, split_into_segments(group))) for group in groups
    ]
    return ProbePlanner(groups, tables, row_count, max_distance)
