"""Test the sharded Katz backoff model against an in-memory reference implementation."""

from __future__ import annotations

import functools
import math
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import assert_rows_equal, settings
from tillworks.llm import batches, inputs, katz, queries, shards

BEGIN, END = " begin", " end"
IDLE_TIMEOUT = "spark.sql.execution.pyspark.udf.idleTimeoutSeconds"


class ReferenceKatzModel:
    """Direct implementation of Katz's backoff formulas, discounting counts of up to five."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.after[context[start:]][word] += 1
        self.seen = [Counter() for _ in range(order)]
        for context, word_counts in self.after.items():
            self.seen[len(context)].update(word_counts.values())

    def events(self, text: str | None) -> list[tuple]:
        tokens = (BEGIN, *tokenize_words(text), END)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def discounted(self, context: tuple, count: int) -> float:
        count_of_counts = self.seen[len(context)]
        if (
            count > 5
            or not count_of_counts[1]
            or 6 * count_of_counts[6] == count_of_counts[1]
        ):
            return count
        correction = 6 * count_of_counts[6] / count_of_counts[1]
        ratio = (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - correction
        ) / (1 - correction)
        return count * ratio if 0 < ratio < 1 else count

    @functools.cache
    def of_seen(self, context: tuple) -> dict[str, float]:
        counts = self.after[context]
        discounted_counts = {
            word: self.discounted(context, count) for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {word: count / total for word, count in discounted_counts.items()}

    @functools.cache
    def backoff(self, context: tuple) -> float:
        seen_probs = self.of_seen(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.chance(context[1:], word) for word in seen_probs)
        )

    def chance(self, context: tuple, word: str) -> float:
        seen_probs = self.of_seen(context)
        if word in seen_probs:
            return seen_probs[word]
        if context:
            return self.backoff(context) * self.chance(context[1:], word)
        singletons = self.seen[0][1]
        doubletons = self.seen[0][2]
        return (1 - sum(seen_probs.values())) / max(
            1, singletons * (singletons - 1) / (2 * doubletons + 2)
        )

    def row(self, text: str | None) -> tuple:
        ngrams = self.events(text)
        unigram_counts = self.after[()]
        num_tokens = unigram_counts.total()
        base_score = sum(
            math.log10(
                (unigram_counts[word] + 1) / (num_tokens + len(unigram_counts) + 1)
            )
            for _, word in ngrams
        )
        score = sum(math.log10(self.chance(*ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(word in unigram_counts for _, word in ngrams),
            num_tokens,
            base_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    rows = [
        *((seed, generate_text(seed, 3 * seed)) for seed in range(40)),
        *EDGE_CASE_ROWS,
        (50, "one pair " * 999),
    ]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows]
    reference = ReferenceKatzModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], order
    )
    expected = [
        (doc_id, not is_train, *reference.row(text))
        for (doc_id, text), is_train in zip(rows, train_mask)
    ]
    df = make_documents_df(spark, rows, "training block score count")
    assert_rows_equal(katz.train_and_score(df, col("doc_id") % 3 > 0, order), expected)


def test_saved_model_scores_unseen_and_long_texts(spark, tmp_path):
    texts = [generate_text(seed, 200) for seed in range(10)]
    katz.train(make_documents_df(spark, enumerate(texts))).save(str(tmp_path))
    model = katz.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(texts, 2)
    rows = [
        (1, "the an " * 800_000),
        (2, "never seen before"),
        (3, None),
        (4, texts[0]),
    ]
    expected = [(doc_id, True, *reference.row(text)) for doc_id, text in rows]
    assert_rows_equal(model.score(make_documents_df(spark, rows).coalesce(1)), expected)


def test_probabilities_from_stored_weights_sum_to_one_per_context(spark):
    texts = [
        *(generate_text(seed, 60) for seed in range(12)),
        *["always these words"] * 9,
    ]
    model = katz.train(make_documents_df(spark, enumerate(texts)), order=3)
    smoothing = model.smoothing
    rows_by_ngram = {
        tuple(row[:order]): row
        for order, table in enumerate(model.tables, start=1)
        for row in table.entries().collect()
    }
    words = [
        katz.UNKNOWN,
        *(key[0] for key in rows_by_ngram if len(key) == 1 and key != (katz.BEGIN,)),
    ]

    def compute_probs(context: tuple) -> np.ndarray:
        counts = np.array(
            [
                rows_by_ngram.get((*context, word), {"count": 0})["count"]
                for word in words
            ]
        )
        if not context:
            return smoothing.word_probabilities(counts)
        seen_probs = (
            smoothing.discounted(len(context) + 1, counts)
            / rows_by_ngram[context].total
        )
        return np.where(
            counts > 0,
            seen_probs,
            rows_by_ngram[context].backoff * compute_probs(context[1:]),
        )

    for context in [
        (),
        *(key for key in rows_by_ngram if len(key) < 3 and key[-1] != katz.END),
    ]:
        oov_prob, *vocab_probs = compute_probs(context)
        assert oov_prob > 0 and min(vocab_probs) > 0
        assert oov_prob * smoothing.unseen_words + sum(vocab_probs) == pytest.approx(
            1, abs=1e-12
        )


def test_total_good_turing_discount_equals_singleton_count():
    count_of_counts = np.array([0, 2000, 450, 180, 100, 60, 40])
    discounts = katz.good_turing_discounts(count_of_counts)
    assert count_of_counts @ discounts == pytest.approx(2000)
    assert discounts[1] == pytest.approx(1 - (0.45 - 0.12) / 0.88) and discounts[6] == 0


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = katz.train_and_score(
        make_documents_df(spark, [(1, "two words")]), lit(None)
    )
    assert_rows_equal(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert katz.train_and_score(make_documents_df(spark, []), lit(True)).collect() == []


def test_composite_keys_wider_than_64_bits_do_not_collide():
    keys = {
        "a": np.array([2**40, 0, 2**40]),
        "b": np.array([2**40, 1, 2**40]),
        "c": np.arange(3) % 2,
    }
    unique_keys, inverse = shards.distinct(keys)
    assert unique_keys["a"].tolist() == [0, 2**40] and inverse.tolist() == [1, 0, 1]


def test_hot_key_is_deduplicated_within_block():
    words = np.concatenate([np.full(100_000, 7), np.arange(8000)])
    messages = shards.Routing({"word": words}, 8).messages({"block": [0]})
    assert max(map(len, messages["word"])) < 1200


def test_batching_messages_to_hot_shards_preserves_scores(spark, monkeypatch):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 1)
    monkeypatch.setattr(shards, "MESSAGES_PER_TURN", 12)
    rows = [
        (seed, f"{generate_text(seed, seed % 9)} in every block") for seed in range(40)
    ]
    reference = ReferenceKatzModel([text for doc_id, text in rows if doc_id % 3], 2)
    scored_df = katz.train_and_score(
        make_documents_df(spark, rows), col("doc_id") % 3 > 0
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, doc_id % 3 == 0, *reference.row(text)) for doc_id, text in rows],
    )


def test_stalled_lookup_is_retried(spark, monkeypatch, tmp_path):
    stall_start_marker = tmp_path / "stalled"
    stall_end_marker = tmp_path / "sat_out"

    def stall_once(values, sizes):
        if TaskContext.get().partitionId() == 0 and not stall_start_marker.exists():
            stall_start_marker.touch()
            time.sleep(45)
            stall_end_marker.touch()
        return batches.lists(values, sizes)

    monkeypatch.setattr(shards, "lists", stall_once)
    monkeypatch.setattr(inputs, "STALL_SECONDS", 15, raising=False)
    rows = [(seed, generate_text(seed, 30)) for seed in range(6)]
    reference = ReferenceKatzModel([text for _, text in rows], 2)
    scored_df = katz.train_and_score(make_documents_df(spark, rows), lit(True))
    assert_rows_equal(
        scored_df, [(doc_id, False, *reference.row(text)) for doc_id, text in rows]
    )
    assert stall_start_marker.exists() and not stall_end_marker.exists()
    assert spark.conf.get(IDLE_TIMEOUT, None) is None


def test_existing_idle_timeout_is_not_overridden(spark):
    with settings(spark, {IDLE_TIMEOUT: "0s"}), inputs.retry_stalled_tasks(spark):
        assert spark.conf.get(IDLE_TIMEOUT) == "0s"


def test_small_keys_and_counts_are_serialized_compactly(spark):
    def make_columns(block):
        return {"word": np.arange(50_000), "count": np.arange(50_000) % 200}

    blocks_df = spark.range(1).toDF("block")
    messages_df = shards.build_messages(
        blocks_df, make_columns, ["word"], {"count": "long"}, 4
    )
    table = shards.ShardedTable.summing(messages_df, 1, ["word"], 4, {"count": "long"})
    responses = table.answers(blocks_df, make_columns).toArrow()
    aligned = shards.align_responses(
        responses, {"word": np.arange(50_000)}, 4, ["count"]
    )
    assert aligned["count"].tolist() == make_columns(None)["count"].tolist()
    assert messages_df.toArrow().nbytes < 4 * 50_000 and responses.nbytes < 2 * 50_000


def test_numeric_packing_round_trips_at_every_width():
    arrays = [
        [255, 0],
        [256],
        [],
        [2**16, 1],
        [2**32 - 1],
        [2**32],
        [-1, 2**63 - 1, -(2**63)],
        [7],
    ]
    column = pa.chunked_array(
        batches.packed(pa.array([values], pa.list_(pa.int64()))) for values in arrays
    )
    assert batches.unpack_column(column).tolist() == [
        value for values in arrays for value in values
    ]
    assert batches.packed_sizes(column).tolist() == [len(values) for values in arrays]
    assert batches.unpack_column(
        batches.packed(pa.array([[0.1], [1e-300]]))
    ).tolist() == [0.1, 1e-300]
    for values in arrays:
        serialized = pa.scalar(batches.to_bytes(np.array(values, np.int64)))
        assert batches.from_bytes(serialized).tolist() == values


@pytest.mark.parametrize("largest", [3, 2**54 - 1, 2**54, 2**63 - 1, -1])
def test_distinct_keys_are_sorted_at_any_bit_width(largest):
    columns = np.random.default_rng(0).choice(np.array([0, 1, 2, largest]), (3, 500))
    unique_keys, inverse = shards.distinct(dict(zip("abc", columns)))
    expected_keys, expected_inverse = np.unique(columns, axis=1, return_inverse=True)
    assert np.array_equal(list(unique_keys.values()), expected_keys)
    assert np.array_equal(inverse, expected_inverse.ravel())


def test_query_holds_out_one_seventh_and_beats_baseline_on_training_set(spark, year):
    scores_pdf = queries.language_model_scores(spark, year).toPandas()
    train_pdf = scores_pdf[~scores_pdf.held_out]
    assert 0.1 < scores_pdf.held_out.mean() < 0.2
    assert set(scores_pdf.train_tokens) == {train_pdf.n_tokens.sum()}
    assert (train_pdf.n_known == train_pdf.n_tokens).all()
    assert (train_pdf.score > train_pdf.base_score).mean() > 0.99
