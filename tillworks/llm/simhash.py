"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search (see ``hamming``), so exact duplicates add nothing
to its cost. Duplicate groups are the connected components of the graph of matching fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, struct, xxhash64

from tillworks.llm import hamming
from tillworks.llm.batches import (
    sizes_to_offsets,
    lists,
    positions_in_runs,
    split_words,
    slice_texts_by_bytes,
)
from tillworks.llm.inputs import sanitize_text
from tillworks.llm.pigeonhole import bits_of
from tillworks.operators.frames import keep_first
from tillworks.scratch import materialize

SEED = 42


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(lists(words.cast(pa.binary()), [len(words)]), b" ")[
        0
    ].as_py()
    word_starts = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    text_starts = sizes_to_offsets(word_counts)

    shingle_counts = np.maximum(
        word_counts - shingle_words + 1, np.minimum(word_counts, 1)
    )
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    shingle_starts = text_starts[text_idx] + positions_in_runs(shingle_counts)
    shingle_ends = np.minimum(shingle_starts + shingle_words, text_starts[text_idx + 1])
    spans = zip(
        word_starts[shingle_starts].tolist(), (word_starts[shingle_ends] - 1).tolist()
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined_words[start:stop], SEED) for start, stop in spans], "<u8"
    )

    # A per-text histogram of byte values takes an eighth of the work of counting individual bits.
    octet_bits = bits_of(np.arange(256))[:, :8].astype(float)
    fingerprints = []
    for octets in hashes.view(np.uint8).reshape(-1, 8).T:
        counts = np.bincount(
            text_idx * 256 + octets, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority = 2 * (counts @ octet_bits) > shingle_counts[:, None]
        fingerprints.append(np.packbits(majority, axis=1, bitorder="little"))
    return np.hstack(fingerprints).view("<i8").ravel()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed long. The text must not be null.

    A-Z are lower-cased and the text is split on ASCII whitespace. Each shingle of ``shingle_words``
    words, including repeats, is joined with spaces and hashed with XXH64; a shorter text forms a
    single shingle. A bit is set if it is set in more than half of the hashes, so ties and texts
    without words produce zeros.
    """

    @arrow_udf("long")
    def compute_simhash(texts: pa.Array) -> pa.Array:
        parts = [
            _fingerprints(texts[span], shingle_words)
            for span in slice_texts_by_bytes(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return compute_simhash(text)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Null or empty text has fingerprint 0 and is matched like any other. Each input row produces one
    output row, even if its id is duplicated or null. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    simhash = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    hashes = materialize(documents.select("doc_id", simhash))
    return hashes.join(
        _min_per_component(hashes, "doc_id", max_distance), "fingerprint"
    ).select("doc_id", "fingerprint", col("smallest").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties between rows with
    the same id are broken by a content hash.
    """
    identity = struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    simhash = fingerprint(sanitize_text(), shingle_words).alias("fingerprint")
    hashes = materialize(documents.select(identity.alias("identity"), simhash))
    canonical = _min_per_component(hashes, "identity", max_distance)
    # Duplicates are reduced map-side, and a plain string key lets the join reuse the same shuffle.
    rows = documents.select(
        struct("*").alias("row"), identity.cast("string").alias("key")
    )
    rows = keep_first(rows, ["key"], ["xxhash64(string(row))"])
    return rows.join(
        canonical.selectExpr("string(smallest) AS key").distinct(), "key"
    ).select("row.*")


def _min_per_component(hashes: DataFrame, column: str, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's minimum ``column``, as ``smallest``."""
    min_value = F.min("smallest").alias("smallest")
    distinct = materialize(
        hashes.withColumnRenamed(column, "smallest")
        .groupBy("fingerprint")
        .agg(min_value)
    )
    matched = materialize(
        hamming.find_connected_components(distinct, max_distance).join(
            distinct, "fingerprint"
        )
    )
    component_mins = materialize(matched.groupBy("component").agg(min_value))
    resolved = (
        matched.drop("smallest").join(component_mins, "component").drop("component")
    )
    return materialize(
        distinct.join(matched, "fingerprint", "anti").unionByName(resolved)
    )
