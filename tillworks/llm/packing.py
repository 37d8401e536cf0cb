"""Sequence packing for tokenised documents, splitting only those that exceed the capacity.

The whole corpus is one bin-packing problem. Spark builds a histogram of piece lengths,
``bin_patterns`` plans the bins from it, and Spark then assigns each piece to a planned slot.
"""

from __future__ import annotations

import itertools
import math
from array import array
from collections.abc import Callable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tillworks.llm import bin_patterns
from tillworks.llm.batches import (
    sizes_to_offsets,
    lists,
    positions_in_runs,
    split_words,
    slice_texts_by_bytes,
)
from tillworks.llm.inputs import WIDE_ROW_WRITE_OPTIONS, sanitize_text
from tillworks.scratch import materialize

ID_BYTES = 4
SLICE_BYTES = 8 << 20
REMEMBERED_BYTES = 24 << 20
BYTES_PER_CALL = 2048
# Latin-1 letters that remain letters after Unicode composition and lowercasing.
STEM_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
END_MARKS = ".,;:!?"


class _WordCache:
    """Cache of token ids for recently seen words."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's packed token ids, passing only distinct cache misses to ``encode``."""
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, encode(self._words[num_cached:])])
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        if self._words.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        return ids


def _lines(words: pa.Array) -> Iterator[tuple[slice, str]]:
    """Batch words into ``(slice, space-joined text)`` pairs, one per tokenizer call."""
    chunks = list(slice_texts_by_bytes(words, BYTES_PER_CALL))
    lines = pc.binary_join(
        lists(words, [chunk.stop - chunk.start for chunk in chunks]), " "
    )
    return zip(chunks, lines.to_pylist())


def _split_ids(ids: array, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * ID_BYTES),
        pa.py_buffer(ids.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _TextEncoder:
    """Encodes texts as token ids packed into unsigned 32-bit integers.

    If the tokenizer discards whitespace, a word's ids do not depend on context, so only words
    missing from this task's cache are tokenised. If it is also case-insensitive and splits off
    punctuation, "Word", "word," and "WORD!" share the cached ids of one stem.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordCache()
        self._stems = _WordCache()
        probe_text = " One word,  two\twords\r\n\x0b\x0cand 3 more. "
        self._by_word = self._whole(probe_text) == b"".join(
            map(self._whole, probe_text.split())
        )
        self._last_ids = self._ids_that_end_words()
        self._by_stem = len(self._last_ids) > 0 and self._shares_stems()

    def _ids_that_end_words(self) -> np.ndarray:
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab(with_added_tokens=False) if suffix else {}
        return np.array(
            [i for token, i in vocab.items() if token.endswith(suffix)], np.uint32
        )

    def _shares_stems(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            not token.content.strip(STEM_LETTERS + END_MARKS) for token in added_tokens
        ):
            return False
        probe_pairs = list(zip(STEM_LETTERS, itertools.cycle(END_MARKS)))
        raw_text = " ".join(letter * 2 + mark for letter, mark in probe_pairs)
        normalized_text = " ".join(
            f"{letter.lower() * 2} {mark}" for letter, mark in probe_pairs
        )
        return self._whole(raw_text) == self._whole(normalized_text)

    def _whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _each(self, words: pa.Array) -> pa.Array:
        """Encode words in batches and map the token ids back to words by character offset."""
        word_starts = sizes_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ids, token_starts = array("I"), [word_starts[:0]]
        for chunk, line in _lines(words):
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
            token_starts.append(word_starts[chunk.start] + starts)
        return _split_ids(
            ids, np.searchsorted(np.concatenate(token_starts), word_starts)
        )

    def _each_stem(self, stems: pa.Array) -> pa.Array:
        """Like ``_each``, but split on end-of-word tokens to avoid computing offsets."""
        ids = array("I")
        for _, line in _lines(stems):
            ids.fromlist(
                self._tokenizer.encode_batch_fast([line], add_special_tokens=False)[
                    0
                ].ids
            )
        ends = (
            np.flatnonzero(np.isin(np.asarray(ids), self._last_ids, kind="table")) + 1
        )
        return (
            _split_ids(ids, np.append(0, ends))
            if len(ends) == len(stems)
            else self._each(stems)
        )

    def _each_by_stem(self, words: pa.Array) -> pa.Array:
        """Encode Latin-1 words as a lowercase stem plus trailing punctuation, and others as is."""
        has_stem = pc.match_substring_regex(words, f"^[{STEM_LETTERS}]+[{END_MARKS}]*$")
        stems = pc.utf8_lower(pc.ascii_rtrim(words.filter(has_stem), END_MARKS))
        stem_ids = self._stems.ids_of(stems, self._each_stem)
        remainders = pc.if_else(
            has_stem, pc.utf8_ltrim(words, STEM_LETTERS), words
        ).dictionary_encode()
        return pc.binary_join_element_wise(
            pc.replace_with_mask(pa.repeat(b"", len(words)), has_stem, stem_ids),
            self._each(remainders.dictionary).take(remainders.indices),
            b"",
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        words, word_counts = split_words(texts.cast(pa.string()))
        ids = self._words.ids_of(
            words, self._each_by_stem if self._by_stem else self._each
        )
        return pc.binary_join(lists(ids, word_counts), b"").to_pylist()


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and split after every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    gives one piece containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are still
    processed. Other columns are ignored. Empty input gives an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    capacity_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TextEncoder(tokenizer_json)
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"], SLICE_BYTES):
                encoded_docs = [
                    ids + eos_bytes for ids in encoder.encode(batch["text"][row_slice])
                ]
                pieces = [
                    ids[start : start + capacity_bytes]
                    for ids in encoded_docs
                    for start in range(0, len(ids), capacity_bytes)
                ]
                piece_counts = [
                    math.ceil(len(ids) / capacity_bytes) for ids in encoded_docs
                ]
                piece_idx = positions_in_runs(piece_counts)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(
                            np.repeat(range(len(encoded_docs)), piece_counts)
                        ),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": [len(ids) // ID_BYTES for ids in pieces],
                        "ids": pieces,
                    }
                )

    texts_df = documents.select(col("doc_id").cast("long"), sanitize_text())
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset``, leaving no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. All columns are preserved, and the two output columns are
    overwritten if present. Duplicate rows each get their own slot. Pieces of equal length are
    ordered using a hash of ``doc_id`` and ``piece``, so the result does not depend on the
    partitioning. Empty input gives an empty result.
    """
    passthrough_df = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(passthrough_df, WIDE_ROW_WRITE_OPTIONS).select(
        struct("*").alias("row"), "length", xxhash64("doc_id", "piece").alias("draw")
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        length_counts[length] = count

    slots_df = _build_slot_table(
        pieces.sparkSession, bin_patterns.plan_bins(length_counts)
    )
    slot_idx = col("rank") - col("first_rank")
    return (
        _with_rank(materialized_df, length_counts)
        .join(broadcast(slots_df), "length")
        .filter((slot_idx >= 0) & (slot_idx < col("bins") * col("each")))
        .select(
            "row.*",
            expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
            (col("first_offset") + slot_idx % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def _build_slot_table(
    spark: SparkSession, patterns: list[bin_patterns.BinPattern]
) -> DataFrame:
    """Map each length's rank ranges to sequence slots. The capacity bounds the table size."""
    rows, first_sequence, next_rank = [], 0, {}
    for contents, num_bins in patterns:
        offset = 0
        for length, pieces_per_bin in contents:
            rows.append(
                (
                    length,
                    next_rank.get(length, 0),
                    num_bins,
                    pieces_per_bin,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] = next_rank.get(length, 0) + num_bins * pieces_per_bin
            offset += length * pieces_per_bin
        first_sequence += num_bins
    names = ["length", "first_rank", "bins", "each", "first_sequence", "first_offset"]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))


def _with_rank(pieces: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    To avoid skew, the n pieces of a length are hashed into about sqrt(n) buckets. Rows are numbered
    within each bucket and offset by the cumulative bucket sizes, so each sort covers only about
    sqrt(n) rows of a length.
    """
    num_buckets_sql = f"array({', '.join(str(math.isqrt(count) or 1) for count in length_counts.tolist())})"
    bucketed_df = pieces.withColumn(
        "bucket", expr(f"pmod(draw, {num_buckets_sql}[length])")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets_df = (
        bucketed_df.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", (running_total - col("count")).alias("before"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("draw")
    )
    return bucketed_df.join(
        materialize(bucket_offsets_df), ["length", "bucket"]
    ).withColumn("rank", col("before") + rank_in_bucket - 1)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Returns each sequence's ``ids``, and its pieces' ``doc_ids`` and ``lengths`` for attention masks.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
