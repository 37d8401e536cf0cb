"""Byte-level BPE encoding over overlapping chunks, and decoding by concatenating token bytes.

Each text is split into overlapping chunks that are pre-tokenized independently. A chunk that
starts inside a pre-token is initially misaligned. Because the split pattern has no look-behind,
adjacent chunks stay aligned from their first shared boundary onward. Chunks are stitched at that
boundary and the pre-tokens are then encoded, giving the same ids as encoding the text in one pass.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import re
import sys
from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    flatten,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillworks.llm.batches import (
    sizes_to_offsets,
    list_sizes,
    lists,
    slice_by_size,
    slice_texts_by_bytes,
)
from tillworks.llm.inputs import WIDE_ROW_WRITE_OPTIONS, sanitize_text
from tillworks.operators.frames import union_all
from tillworks.scratch import materialize

# The standard byte-level BPE split pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_CACHE_ENTRIES = 250_000
MAX_CACHED_PRE_TOKEN_LENGTH = 64
IDS_PER_SLICE = 1 << 19
GROWTH_FACTOR = 16

# Truncation can change where a chunk's last pre-tokens start: "'r" splits differently from "'re".
UNSTABLE_PRE_TOKENS = 2


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ids, which are also the merge ranks, and the split pattern.

    The pattern must match every character, and have no capturing group, anchor or look-behind.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        return cls(ranks, pattern)


@functools.cache
def _newer_unicode_pattern() -> str:
    """Build a pattern for characters assigned in ``regex`` but not in tiktoken's older Unicode."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    newer_chars = encoding.decode(
        encoding.encode_ordinary(regex.sub(r"\p{C}+", "", all_chars))
    )
    code_points = np.array([*map(ord, newer_chars), sys.maxunicode])
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges) + "]"


class _PreTokenizer:
    """Splits text into pre-tokens, treating the same characters as unassigned as tiktoken does."""

    def __init__(self, pattern: str, newer_pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._newer = re.compile(newer_pattern)
        self._maybe_newer = re.compile(f"[{newer_pattern[1]}-{chr(sys.maxunicode)}]")

    def __call__(self, text: str) -> list[str]:
        if not (self._maybe_newer.search(text) and self._newer.search(text)):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(self._newer.sub(chr(sys.maxunicode), text))
        return [text[match.start() : match.end()] for match in matches]


class _PreTokenEncoder(dict):
    """Applies BPE merges to individual pre-tokens and stores the results in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merge = tiktoken.Encoding(
            "pieces",
            pat_str="(?s).+",
            mergeable_ranks=dict(vocabulary.ranks),
            special_tokens={},
        ).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", self._merge(piece)).tobytes()
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= MAX_CACHED_PRE_TOKEN_LENGTH:
            self[piece] = ids
        return ids

    def ids_of(self, pre_tokenized_texts: Iterable[Iterable[str]]) -> pa.ListArray:
        packed = [
            b"".join(map(self.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized_texts
        ]
        return lists(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )


class _Decoder:
    """Decodes token ids to bytes in size-bounded slices."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        id_to_token = {rank: token for token, rank in vocabulary.ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def bytes_of(self, sequences: pa.Array) -> pa.Array:
        sizes = list_sizes(sequences)
        texts = [pa.array([], pa.binary())]
        for row_slice in slice_by_size(sizes, IDS_PER_SLICE):
            ids = sequences[row_slice].flatten()
            in_range = pc.and_(
                pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))
            )
            tokens = lists(
                self._tokens.take(pc.if_else(in_range, ids, None)), sizes[row_slice]
            )
            texts.append(
                pc.if_else(
                    sequences[row_slice].is_valid(), pc.binary_join(tokens, b""), None
                )
            )
        return pa.concat_arrays(texts)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 512,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full and return ``doc_id`` and ``ids``, without special tokens.

    Chunks start ``chunk_chars`` apart and extend ``overlap`` characters into the next chunk. A
    text's chunks are distributed across the cluster; single-chunk texts need no stitching or
    shuffle. If adjacent chunks share no boundary, e.g. inside a word longer than the overlap, the
    text is retried with larger chunks, so the result never depends on these two sizes.
    ``round_trip`` adds a ``decoded`` column, using less memory than calling ``decode`` afterwards.

    A null or empty text produces an empty id list. Each input row produces one output row, even if
    its ``doc_id`` is null or duplicated. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be between 1 and chunk_chars")
    texts = documents.select("doc_id", sanitize_text())
    encoded = []
    while True:
        is_single_chunk = length("text") <= chunk_chars + overlap
        encoded.append(
            _encode_single_chunks(texts.filter(is_single_chunk), vocabulary, round_trip)
        )
        texts = texts.filter(~is_single_chunk)
        chunks = _pre_tokenise(
            _split_into_chunks(texts, chunk_chars, overlap),
            vocabulary,
            chunk_chars,
            overlap,
        )
        chunks = materialize(chunks, WIDE_ROW_WRITE_OPTIONS)
        spans = materialize(_resolve_chunk_spans(chunks, chunk_chars))
        stitched = _encode_spans(chunks, spans.filter("stitched"), vocabulary)
        if round_trip:
            stitched = stitched.withColumn("decoded", decode("ids", vocabulary))
        encoded.append(stitched)
        unstitched = spans.filter("NOT stitched AND chunk = 0")
        if unstitched.isEmpty():
            return union_all(encoded)
        texts = texts.join(
            unstitched, sha2("text", 256) == col("source.digest"), "semi"
        )
        texts = materialize(texts, WIDE_ROW_WRITE_OPTIONS)
        overlap *= GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 4 * overlap)


def _schema_with_ids(df: DataFrame, *columns: str) -> StructType:
    return df.select(*columns, lit(None).cast("array<int>").alias("ids")).schema


def _encode_single_chunks(
    texts: DataFrame, vocabulary: Vocabulary, round_trip: bool
) -> DataFrame:
    pre_tokenizer = _PreTokenizer(vocabulary.pattern, _newer_unicode_pattern())

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _PreTokenEncoder(vocabulary)
        decoder = _Decoder(vocabulary) if round_trip else None
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                ids = encoder.ids_of(
                    map(pre_tokenizer, batch["text"][row_slice].to_pylist())
                )
                result = pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                )
                yield (
                    result.append_column("decoded", decoder.bytes_of(ids))
                    if decoder
                    else result
                )

    schema = _schema_with_ids(texts, "doc_id")
    if round_trip:
        schema = schema.add("decoded", "binary")
    return texts.mapInArrow(encode_batches, schema)


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks keyed by ``source`` (document id and text digest).

    Identical input rows are deduplicated, with their count recorded in ``copies``.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, scalar in zip(batch["doc_id"], batch["text"]):
                text = scalar.as_py()
                starts = range(0, len(text) - overlap, chunk_chars)
                yield pa.record_batch(
                    {
                        "doc_id": pa.repeat(doc_id, len(starts)),
                        "text": [
                            text[start : start + chunk_chars + overlap]
                            for start in starts
                        ],
                        "digest": [hashlib.sha256(scalar.as_buffer()).hexdigest()]
                        * len(starts),
                        "chunk": np.arange(len(starts)),
                    }
                )

    return (
        texts.mapInArrow(
            chunk_batches, texts.selectExpr("*", "'' AS digest", "0L AS chunk").schema
        )
        .groupBy(struct("doc_id", "digest").alias("source"), "chunk", "text")
        .agg(count("*").alias("copies"))
    )


def _pre_tokenise(
    chunks: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Add each chunk's pre-token ``sizes`` and their start offsets within its two overlaps."""
    pre_tokenizer = _PreTokenizer(vocabulary.pattern, _newer_unicode_pattern())
    new_cols = ("sizes", "head", "tail")

    def pre_tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, text in enumerate(batch["text"]):
                sizes = np.fromiter(map(len, pre_tokenizer(text.as_py())), np.int32)
                starts = sizes_to_offsets(sizes)[:-1].astype(np.int32)
                stable_starts = starts[:-UNSTABLE_PRE_TOKENS]
                arrays = (
                    sizes,
                    starts[starts < overlap],
                    stable_starts[stable_starts >= chunk_chars] - chunk_chars,
                )
                chunk = batch.slice(row_idx, 1)
                for name, values in zip(new_cols, arrays):
                    chunk = chunk.append_column(name, lists(values, [len(values)]))
                yield chunk

    schema = chunks.withColumns(
        {name: lit(None).cast("array<int>") for name in new_cols}
    ).schema
    return chunks.mapInArrow(pre_tokenize_batches, schema)


def _resolve_chunk_spans(chunks: DataFrame, chunk_chars: int) -> DataFrame:
    """Assign each chunk a non-overlapping span from ``start`` to ``stop``.

    ``stitched`` is true if every pair of adjacent chunks in the text shares a pre-token boundary.
    ``stop`` is null for a text's last chunk.
    """
    source_window = Window.partitionBy("source")
    ordered_window = source_window.orderBy("chunk")
    next_head = lead("head").over(ordered_window)
    boundaries = chunks.select(
        "source",
        "chunk",
        isnull(next_head).alias("last"),
        array_min(array_intersect("tail", next_head)).alias("seam"),
    )
    return boundaries.select(
        "source",
        "chunk",
        lag("seam", 1, 0).over(ordered_window).alias("start"),
        (col("seam") + chunk_chars).alias("stop"),
        bool_and(col("last") | isnotnull("seam")).over(source_window).alias("stitched"),
    )


def _encode_spans(
    chunks: DataFrame, spans: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    passthrough_cols = ["source", "chunk", "copies"]

    def get_pre_tokens(
        text: pa.Scalar, sizes: pa.Scalar, start: pa.Scalar, stop: pa.Scalar
    ) -> list[str]:
        text, offsets = text.as_py(), sizes_to_offsets(sizes.values.to_numpy())
        span_offsets = offsets[
            (offsets >= start.as_py()) & (offsets <= (stop.as_py() or len(text)))
        ]
        return [
            text[begin:end] for begin, end in itertools.pairwise(span_offsets.tolist())
        ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _PreTokenEncoder(vocabulary)
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                span_cols = (
                    batch[row_slice].select(["text", "sizes", "start", "stop"]).columns
                )
                ids = encoder.ids_of(map(get_pre_tokens, *span_cols))
                yield batch[row_slice].select(passthrough_cols).append_column(
                    "ids", ids
                )

    sorted_chunks = sort_array(collect_list(struct("chunk", "ids")))
    return (
        chunks.join(spans, ["source", "chunk"])
        .select(*passthrough_cols, "text", "sizes", "start", "stop")
        .mapInArrow(encode_batches, _schema_with_ids(chunks, *passthrough_cols))
        .groupBy("source", "copies")
        .agg(flatten(sorted_chunks["ids"]).alias("ids"))
        .select("source.doc_id", "ids", explode(sequence(lit(1), "copies")))
        .select("doc_id", "ids")
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to a binary value, which may not be valid UTF-8.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown id, gives null.
    """
    decoder = _Decoder(vocabulary)

    @arrow_udf("binary")
    def joined(sequences: pa.Array) -> pa.Array:
        return decoder.bytes_of(sequences)

    return joined(ids)
