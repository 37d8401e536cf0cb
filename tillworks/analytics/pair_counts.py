"""Per-task co-purchase counting: computes one row block of the co-occurrence matrix."""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Lets tasks run this module on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_block_pairs(
    order_batches: Iterable[pa.ListArray],
    block_id: int,
    num_blocks: int,
    num_codes: int,
    min_count: int,
) -> pa.RecordBatch:
    """Count co-occurrences of each product in a block with every product that has a higher code.

    Args:
        order_batches: Batches of orders, each order an ascending list of product codes.
        block_id: The block to count, made up of the codes where ``code % num_blocks == block_id``.
        num_blocks: The number of blocks.
        num_codes: The number of possible codes; every code must be less than this.
        min_count: The minimum count for a pair to be returned.

    Memory usage is bounded by the block's counters plus one batch, regardless of order count.
    """
    counts = np.zeros(-(-num_codes // num_blocks) * num_codes, dtype=np.int64)
    for batch in order_batches:
        codes = batch.flatten().to_numpy().astype(np.int64)
        order_sizes = batch.value_lengths().to_numpy()
        in_block_idx = np.flatnonzero(codes % num_blocks == block_id)
        row_start = codes[in_block_idx] // num_blocks * num_codes
        order_end = np.repeat(np.cumsum(order_sizes), order_sizes)[in_block_idx]
        other_idx = in_block_idx + 1
        while (in_bounds := other_idx < order_end).any():
            row_start = row_start[in_bounds]
            order_end = order_end[in_bounds]
            other_idx = other_idx[in_bounds]
            np.add.at(counts, row_start + codes[other_idx], 1)
            other_idx += 1
    flat_idx = np.flatnonzero(counts >= min_count)
    return pa.record_batch(
        {
            "code_a": (flat_idx // num_codes * num_blocks + block_id).astype(np.int32),
            "code_b": (flat_idx % num_codes).astype(np.int32),
            "pair_orders": counts[flat_idx],
        }
    )
