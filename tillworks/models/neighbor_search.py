"""Executor-side lookalike search: exact cosine similarity within windows of sorted profiles."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Lets tasks run this module on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_within(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Return each household's ``k`` nearest neighbors within one batch of profiles."""
    ids = batch.column("household_id")
    n_rows = batch.num_rows
    entries = batch.column("profile").flatten()
    categories = entries.field("category").dictionary_encode()
    row_idx = np.repeat(
        np.arange(n_rows), batch.column("profile").value_lengths().to_numpy()
    )

    vectors = np.zeros((n_rows, len(categories.dictionary)))
    vectors[row_idx, categories.indices.to_numpy()] = entries.field("spend").to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)

    k = min(k, n_rows - 1)
    household_idx = np.repeat(np.arange(n_rows), k)
    neighbor_idx = np.argpartition(-similarities, k, axis=1)[:, :k].ravel()
    return pa.record_batch(
        {
            "household_id": ids.take(household_idx),
            "neighbor_id": ids.take(neighbor_idx),
            "similarity": np.minimum(similarities[household_idx, neighbor_idx], 1.0),
        }
    )
