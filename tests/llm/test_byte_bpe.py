"""Test chunked BPE encoding against unchunked tiktoken output, and round-trip decoding."""

from __future__ import annotations

import hashlib
import random

import pytest
import tiktoken

from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows_equal, make_df
from tillworks.llm import byte_bpe, queries


def encode_unchunked(vocabulary: byte_bpe.Vocabulary, rows) -> list[tuple]:
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return [(doc_id, encoding.encode_ordinary(text or "")) for doc_id, text in rows]


def generate_chunk_boundary_text(seed: int) -> str:
    """Generate text from fragments whose tokenization is most sensitive to chunk boundaries."""
    fragments = [
        "'s",
        "'re",
        "'ll",
        "'",
        "!",
        " ",
        "  ",
        "\n",
        " \n ",
        "a",
        "re",
        "12",
        "é",
        "漢",
        "🙂",
    ]
    return "".join(random.Random(seed).choices(fragments, k=seed))


@pytest.mark.parametrize(
    ("chunk_chars", "overlap"), [(40, 20), (7, 7), (16, 3), (32_768, 512)]
)
def test_chunked_encoding_matches_unchunked(spark, vocabulary, chunk_chars, overlap):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_chunk_boundary_text(seed)) for seed in range(150)),
        (1, "<|endoftext|>"),
    ]
    df = make_documents_df(spark, rows, "ids chunk source copies")
    assert_rows_equal(
        byte_bpe.encode(df, vocabulary, chunk_chars, overlap),
        encode_unchunked(vocabulary, rows),
    )


def test_encodes_long_texts_and_words_longer_than_overlap(spark, vocabulary):
    long_word_text = generate_text(1, 6000) + "x" * 40_000 + " " * 3000 + "end"
    rows = [
        (1, generate_text(1, 200_000)),
        (2, long_word_text),
        (2, long_word_text),
        (None, long_word_text),
    ]
    assert_rows_equal(
        byte_bpe.encode(make_documents_df(spark, rows), vocabulary),
        encode_unchunked(vocabulary, rows),
    )


def test_letter_and_digit_splitting_matches_tiktoken_across_unicode_versions(
    spark, vocabulary
):
    code_points = [
        *range(0x500, 0x900),
        *range(0x11D00, 0x11E00),
        *range(0x32300, 0x32400),
    ]
    rows = [(1, "".join(f"{chr(code_point)}'s " for code_point in code_points))]
    assert_rows_equal(
        byte_bpe.encode(make_documents_df(spark, rows), vocabulary),
        encode_unchunked(vocabulary, rows),
    )


def test_encoding_is_exact_when_chunk_splits_never_align(spark, vocabulary):
    three_digit_vocab = byte_bpe.Vocabulary(vocabulary.ranks, r"\p{N}{1,3}|[^\p{N}]+")
    rows = [(1, "1234567890" * 40)]
    assert_rows_equal(
        byte_bpe.encode(make_documents_df(spark, rows), three_digit_vocab, 50, 20),
        encode_unchunked(three_digit_vocab, rows),
    )


def test_decode_concatenates_raw_bytes(spark, vocabulary):
    first_byte_id, second_byte_id = (
        vocabulary.ranks[bytes([byte])] for byte in "é".encode()
    )
    cases = [
        ([first_byte_id, second_byte_id], "é".encode()),
        ([first_byte_id], b"\xc3"),
        ([], b""),
        (None, None),
        ([first_byte_id, None], None),
        ([-1], None),
        ([10**6], None),
    ]
    df = make_df(spark, "ids array<int>, wanted binary", cases)
    assert_rows_equal(df.select("ids", byte_bpe.decode("ids", vocabulary)), cases)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_round_trip_query_hashes_token_ids_and_text(spark, vocabulary, year):
    rows = (
        spark.read.parquet(f"{year}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )

    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc_id,
            len(ids),
            compute_sha256(",".join(map(str, ids))),
            compute_sha256(text or ""),
        )
        for (doc_id, ids), (_, text) in zip(encode_unchunked(vocabulary, rows), rows)
    ]
    assert_rows_equal(queries.token_round_trip(spark, year), expected)
