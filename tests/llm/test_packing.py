"""Test bin packing against exhaustive search and packed sequences against the tokenizer."""

from __future__ import annotations

import functools
import math
import zlib
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tillworks.llm import bin_patterns, packing, queries
from tillworks.llm.inputs import get_tokenizer_path

CAPACITY = 30
lengths_strategy = st.lists(st.integers(1, CAPACITY) | st.integers(6, 14), max_size=10)


def length_histogram(lengths: list[int], capacity: int = CAPACITY) -> np.ndarray:
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def get_bin_loads(patterns: list[bin_patterns.BinPattern]) -> list[int]:
    return sorted(
        sum(size * count for size, count in items)
        for items, num_bins in patterns
        for _ in range(num_bins)
    )


@functools.cache
def fewest_bins(lengths: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(rooms)
    choices = [
        (rooms[:i] + rooms[i + 1 :], free_space)
        for i, free_space in enumerate((*rooms, CAPACITY))
    ]
    return min(
        fewest_bins(
            lengths[:-1], tuple(sorted((*other_bins, free_space - lengths[-1])))
        )
        for other_bins, free_space in choices
        if free_space >= lengths[-1]
    )


@given(lengths_strategy)
@settings(max_examples=400, deadline=None)
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining_counts = bin_patterns.reduce_by_dominance(
        length_histogram(lengths)
    )
    remaining = tuple(np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist())
    assert len(get_bin_loads(fixed)) + fewest_bins(remaining) == fewest_bins(
        tuple(sorted(lengths))
    )
    assert (
        sum(get_bin_loads(fixed)) + sum(remaining) == sum(lengths)
        and max(get_bin_loads(fixed), default=0) <= CAPACITY
    )


@given(st.lists(st.integers(1, CAPACITY) | st.integers(1, 4), max_size=80))
@settings(deadline=None)
def test_bulk_best_fit_matches_per_item_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert get_bin_loads(
        bin_patterns.best_fit_decreasing(length_histogram(lengths))
    ) == sorted(bin_loads)


@pytest.mark.parametrize(
    ("others", "partners"),
    [
        ([], []),
        ([1, 2, 3, 20], [20]),
        ([11, 12, 15], [15]),
        ([7, 8, 16], [16]),
        ([6, 9, 13], [13, 6]),
        ([6, 9, 10, 13], None),
        ([1, 2, 3, 19], None),
    ],
)
def test_finds_dominant_set_for_remaining_capacity(others, partners):
    assert bin_patterns.find_dominant_set(length_histogram(others, 20)) == partners


def test_plan_stays_compact_for_a_trillion_items():
    counts = np.random.default_rng(1).integers(0, 10**9, 2049) * (np.arange(2049) > 0)
    patterns = bin_patterns.plan_bins(counts)
    packed_counts = np.zeros_like(counts)
    for items, num_bins in patterns:
        for length, count in items:
            packed_counts[length] += num_bins * count
    assert (packed_counts == counts).all() and len(patterns) < 3 * 2048


def expected_pieces(tokenizer_path: str, rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, piece_ids in enumerate(
            np.split(ids, range(capacity, len(ids), capacity))
        ):
            pieces.append(
                (doc_id, index, index * capacity, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def assert_gapless(packed_rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_tokenize_and_chunk_matches_tokenizer_ids(spark, name):
    edge_case_text = "\u0301a \u0301 <|endoftext|> x<|endoftext|>y \u2003 \u00a0 ΑΣ ǅ ﬁ 's I'll İ \u212b\u0323"
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 30_000, "de")),
        (2, "a " * 63),
        (3, "a " * 64),
        (4, edge_case_text),
    ]
    pieces_df = packing.tokenize_and_chunk(
        make_documents_df(spark, rows, "ids piece length"), get_tokenizer_path(name), 64
    )
    assert_rows_equal(pieces_df, expected_pieces(get_tokenizer_path(name), rows, 64))


def assert_encodes_like(tokenizer: Tokenizer, texts: list[str]) -> None:
    encoder = packing._TextEncoder(tokenizer.to_str())
    for text in texts:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert encoder.encode(pa.array([text])) == [ids.tobytes()]


def test_case_and_punctuation_variants_are_tokenized_once(tokenizer_path):
    encoder = packing._TextEncoder(Tokenizer.from_file(tokenizer_path).to_str())
    encoder._tokenizer = spy = Mock(wraps=encoder._tokenizer)
    encoder.encode(pa.array(["Größe größe, GRÖßE!!", "größe."]))
    encoder.encode(pa.array(["Größe? größe"]))
    assert str(spy.mock_calls).lower().count("größe") == 1


@pytest.mark.parametrize("remembered", [64, packing.REMEMBERED_BYTES])
def test_stem_caching_preserves_token_ids(tokenizer_path, monkeypatch, remembered):
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", remembered)
    # Build synthetic words that cover each character in each position.
    characters = [
        *map(chr, range(0x400)),
        "\u0958",
        "\u212b",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    templates = [
        "{}",
        "{}.",
        "Ab{}",
        "aB{}?!",
        "{}Ab,",
        "Ab.{}",
        "A{}S;",
        "",
        "3",
        "Ab",
    ]
    texts = [" ".join(map(template.format, characters)) for template in templates]
    assert_encodes_like(Tokenizer.from_file(tokenizer_path), texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["END"]),
        lambda tokenizer: setattr(
            tokenizer,
            "normalizer",
            normalizers.Sequence(
                [normalizers.Lowercase(), normalizers.Replace("or", "o r")]
            ),
        ),
    ],
    ids=["keeps case", "keeps punctuation", "reserves a word", "splits stems"],
)
def test_preserves_token_ids_for_other_tokenizer_configs(tokenizer_path, change):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    change(tokenizer)
    assert_encodes_like(tokenizer, ["Word word, WORD! The END. The end"])


def test_sequences_contain_each_piece_exactly_once(spark, tokenizer_path):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, generate_text(i, i % 50) if i % 3 else "a crowd of copies")
            for i in range(300)
        ),
    ]
    packed_df = packing.pack(
        packing.tokenize_and_chunk(make_documents_df(spark, rows), tokenizer_path, 64),
        64,
    )
    expected = expected_pieces(tokenizer_path, rows, 64)
    assert (
        assert_gapless(packed_df.collect(), 64)
        <= sum(piece[3] for piece in expected) / 64 + 3
    )

    actual_counts = Counter()
    for sequence in packing.assemble_sequences(packed_df).collect():
        parts = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        actual_counts.update(zip(sequence.doc_ids, (part.tobytes() for part in parts)))
    assert actual_counts == Counter((piece[0], piece[4]) for piece in expected)


def test_pack_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    pieces_df = make_df(
        spark,
        "doc_id long, piece int, length long",
        [(i, 0, 1 + i % 7) for i in range(200)],
    )
    packed_df = packing.pack(
        add_conflicting_columns(pieces_df, "rank bucket row offset"), 10
    )
    assert packed_df.columns[3:] == [
        "rank",
        "bucket",
        "row",
        "with.dot",
        "sequence_id",
        "offset",
    ]
    assert_rows_equal(
        packed_df.drop("rank", "bucket", "row", "with.dot"), packing.pack(pieces_df, 10)
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]), 10
        )


def test_empty_input_returns_no_pieces(spark, tokenizer_path):
    assert (
        packing.pack(
            packing.tokenize_and_chunk(make_documents_df(spark, []), tokenizer_path)
        ).collect()
        == []
    )


def test_query_sequence_count_is_near_optimal(spark, tokenizer_path, year):
    rows = (
        spark.read.parquet(f"{year}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(tokenizer_path, rows, 2048)
    ]
    packed_df = queries.packed_pieces(spark, year)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    lower_bound = math.ceil(sum(piece[3] for piece in expected) / 2048)
    assert assert_gapless(packed_df.collect(), 2048) <= lower_bound + 2
