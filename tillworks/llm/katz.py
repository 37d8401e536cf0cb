"""An n-gram language model with Katz backoff, whose tables are sharded across the cluster.

With c* the Good-Turing discounted count, and h' the context h without its first word::

    P(w | h) = c*(h w) / total(h)           if h w was seen
             = backoff(h) * P(w | h')       otherwise

``backoff(h)`` is the leftover probability mass after discounting in context h, divided by the mass
``P(. | h')`` assigns to words never seen after h, so every context's probabilities sum to exactly
1. If discounting leaves no mass, ``total(h)`` is incremented so that no word has zero probability.

No training n-grams are pruned. Only a few counts of counts are collected to the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit

from tillworks.llm import saved
from tillworks.llm.batches import (
    sizes_to_offsets,
    flatten_lists,
    from_bytes,
    make_single_row_batch,
    positions_in_runs,
    split_words,
    slice_texts_by_bytes,
    to_bytes,
)
from tillworks.llm.inputs import (
    WIDE_ROW_WRITE_OPTIONS,
    retry_stalled_tasks,
    limit_resource_usage,
    sanitize_text,
)
from tillworks.llm.shards import (
    Arrays,
    Block,
    ShardedTable,
    align_responses,
    build_messages,
)
from tillworks.scratch import materialize, temporarily

UNKNOWN, BEGIN, END, FIRST_WORD = range(4)

BLOCK_BYTES = 5 << 20
WORDS_PER_SHARD = 1_000_000
MIN_SHARDS = 48

_COUNT_SCHEMA = {"count": "long"}
_MODEL_KIND = "Katz model"


@dataclass(frozen=True)
class TokenSequences:
    """The concatenated word ids of several sequences, with their lengths in ``sizes``."""

    words: np.ndarray
    sizes: np.ndarray

    def ngrams(self, order: int) -> tuple[np.ndarray, Arrays]:
        """Return the end positions and word ids of all n-grams of the given order."""
        ends = np.flatnonzero(positions_in_runs(self.sizes) >= order - 1)
        key_offsets = enumerate(_key_names(order), start=1 - order)
        return ends, {name: self.words[ends + offset] for offset, name in key_offsets}


@dataclass(frozen=True)
class SmoothingParams:
    """Corpus-level training statistics used for smoothing.

    ``freed[n - 1][c]`` is the discount c - c* for an n-gram seen c times; the last entry covers all
    larger counts. The leftover unigram mass is split evenly among ``unseen_words`` unknown words.
    """

    tokens: int
    distinct_tokens: int
    unseen_words: float
    freed_by_words: float
    freed: tuple[np.ndarray, ...]

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts c* for n-grams of the given order."""
        return counts - self.freed[order - 1].take(counts, mode="clip")

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities P(w) for words with the given counts."""
        total = self.tokens + (self.freed_by_words == 0)
        unknown_pseudocount = (self.freed_by_words or 1) / self.unseen_words
        return (
            np.where(counts > 0, self.discounted(1, counts), unknown_pseudocount)
            / total
        )


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return c - c* for c = 0 to k + 1, given how many n-grams were seen 0 to k + 1 times.

    Counts above k are considered reliable and are not discounted (Katz, 1987). A count is also
    left undiscounted if sparse data puts its estimate outside 0 < c* < c.
    """
    frequencies = counts_of_counts.astype(float)
    max_count = len(counts_of_counts) - 1
    count = np.arange(1, max_count)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = max_count * frequencies[max_count] / frequencies[1]
        estimate = (
            (count + 1) * frequencies[count + 1] / frequencies[count]
            - count * correction
        ) / (1 - correction)
    is_valid = (estimate > 1e-9) & (estimate < count - 1e-9)
    return np.concatenate([[0], np.where(is_valid, count - estimate, 0), [0]])


@dataclass(frozen=True)
class KatzModel:
    """The ``vocabulary`` maps a word's 64-bit hash to its id; ``tables[n - 1]`` holds n-grams.

    Each table stores the n-gram's ``count``. Below the highest order, it also stores the ``total``
    and ``backoff`` of the n-gram as a context, or zeros if it never occurs as one.
    """

    vocabulary: ShardedTable
    tables: tuple[ShardedTable, ...]
    smoothing: SmoothingParams

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each document's full ``text``; see ``train_and_score`` for the output columns."""
        with limit_resource_usage(documents.sparkSession):
            with _materialize_blocks(documents, lit(False)) as blocks:
                corpus = _with_word_ids(blocks, self.vocabulary)
            return _score_corpus(self, corpus)

    def save(self, folder: str) -> None:
        """Write the model to a new folder that ``load`` can read."""
        indexed_tables = enumerate((self.vocabulary, *self.tables))
        tables = {_table_name(order): table.rows for order, table in indexed_tables}
        smoothing = asdict(self.smoothing) | {
            "freed": np.array(self.smoothing.freed).tolist()
        }
        metadata = {"shards": self.vocabulary.shards, "smoothing": smoothing}
        saved.write(
            self.vocabulary.rows.sparkSession, folder, _MODEL_KIND, metadata, tables
        )


def load(spark: SparkSession, folder: str) -> KatzModel:
    """Load a model written by ``KatzModel.save``."""
    metadata = saved.read_metadata(spark, folder, _MODEL_KIND)
    discounts = tuple(map(np.array, metadata["smoothing"]["freed"]))

    def load_table(order: int) -> ShardedTable:
        df = saved.table(spark, folder, _table_name(order))
        return ShardedTable(df, _key_names(order) or ["word_hash"], metadata["shards"])

    vocabulary, *tables = map(load_table, range(len(discounts) + 1))
    return KatzModel(
        vocabulary,
        tuple(tables),
        SmoothingParams(**metadata["smoothing"] | {"freed": discounts}),
    )


def _table_name(order: int) -> str:
    return f"{order}-grams" if order else "vocabulary"


def train(documents: DataFrame, order: int = 2, discount_up_to: int = 5) -> KatzModel:
    """Train a model on each document's full ``text``; see ``train_and_score`` for details."""
    with limit_resource_usage(documents.sparkSession):
        return _train(documents, lit(True), order, discount_up_to)[0]


def train_and_score(
    documents: DataFrame, training: Column, order: int = 2, discount_up_to: int = 5
) -> DataFrame:
    """Train on the rows where ``training`` is true and score all rows, scanning the input once.

    Each text is split on ASCII whitespace, with A-Z lower-cased and one end token appended. The
    first word's context is the beginning of the text.

    Returns ``doc_id``; ``held_out``; ``n_tokens``; ``n_known``, the in-vocabulary token count;
    ``train_tokens``; ``score``, the model's log10 probability of the text; and ``base_score``,
    its log10 probability under an add-one smoothed unigram baseline.

    A null or empty text has only the end token. Rows with a null or duplicate ``doc_id`` are
    trained on and scored like any other, and extra columns are ignored. With no training rows, all
    tokens are unknown and both scores are 0. An empty input produces an empty result.
    """
    with limit_resource_usage(documents.sparkSession):
        return _score_corpus(*_train(documents, training, order, discount_up_to))


def _key_names(order: int) -> list[str]:
    return [f"word_{position}" for position in range(1, order + 1)]


def _build_blocks(documents: DataFrame, training: Column) -> DataFrame:
    """Tokenize texts and pack them into blocks, dictionary-encoding the words of each block."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_texts_by_bytes(batch["text"], BLOCK_BYTES)
        )
        for block_id, chunk in enumerate(
            chunks, start=TaskContext.get().partitionId() << 32
        ):
            words, sizes = split_words(pc.ascii_lower(chunk["text"]))
            encoded = words.cast(pa.binary()).dictionary_encode()
            hashes = map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
            yield make_single_row_batch(
                block=block_id,
                sizes=sizes,
                training=chunk["training"].to_numpy(zero_copy_only=False),
                codes=to_bytes(encoded.indices.to_numpy()),
                word_hash=np.fromiter(hashes, np.uint64).view(np.int64),
            ).append_column("doc_id", pa.array([chunk["doc_id"]], pa.list_(pa.int64())))

    return documents.select(
        col("doc_id").cast("long"),
        sanitize_text(),
        training.eqNullSafe(True).alias("training"),
    ).mapInArrow(
        encode_blocks,
        "block long, sizes array<long>, training array<boolean>, codes binary,"
        " word_hash array<long>, doc_id array<long>",
    )


@contextmanager
def _materialize_blocks(documents: DataFrame, training: Column) -> Iterator[DataFrame]:
    """Materialize the blocks before enabling the idle timeout, as computing them may be slow."""
    with temporarily(
        _build_blocks(documents, training), WIDE_ROW_WRITE_OPTIONS
    ) as blocks:
        with retry_stalled_tasks(documents.sparkSession):
            yield blocks


def _build_vocabulary(blocks: DataFrame, shards: int) -> ShardedTable:
    """Assign ids to the training words. Frequent words get small ids, which compress well."""

    def count_training_words(block: Block) -> Arrays:
        is_training = np.repeat(
            flatten_lists(block["training"]), flatten_lists(block["sizes"])
        )
        codes, counts = np.unique(
            from_bytes(block["codes"][0])[is_training], return_counts=True
        )
        return {"word_hash": flatten_lists(block["word_hash"])[codes], "count": counts}

    def assign_word_ids(shard: int, sums: Arrays) -> Arrays:
        rank = np.argsort(np.argsort(-sums["count"], kind="stable"))
        return {"word": FIRST_WORD + rank * shards + shard}

    keys = ["word_hash"]
    messages = build_messages(blocks, count_training_words, keys, ["count"], shards)
    return ShardedTable.summing(
        messages, blocks.count(), keys, shards, {"word": "long"}, assign_word_ids
    )


def _with_word_ids(blocks: DataFrame, vocabulary: ShardedTable) -> DataFrame:
    """Materialize the blocks with each text encoded as ``BEGIN``, its word ids and ``END``."""
    shards = vocabulary.shards

    def get_word_hashes(block: Block) -> Arrays:
        return {"word_hash": flatten_lists(block["word_hash"])}

    def map_to_word_ids(block: pa.Table, responses: pa.Table) -> pa.Table:
        codes = from_bytes(block["codes"][0])
        sizes = flatten_lists(block["sizes"])
        ids = align_responses(responses, get_word_hashes(block), shards, ["word"])[
            "word"
        ][codes]
        boundaries = np.repeat(sizes_to_offsets(sizes), 2)[1:-1]
        words = np.insert(ids, boundaries, np.tile([BEGIN, END], len(sizes)))
        encoded = pa.table(
            make_single_row_batch(words=to_bytes(words), sizes=sizes + 2)
        )
        for name in ("block", "training", "doc_id"):
            encoded = encoded.append_column(name, block[name])
        return encoded

    responses = vocabulary.answers(blocks.select("block", "word_hash"), get_word_hashes)
    schema = (
        "words binary, sizes array<long>, block long, training array<boolean>,"
        " doc_id array<long>"
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(map_to_word_ids, schema), WIDE_ROW_WRITE_OPTIONS
    )


def _unpack_sequences(block: Block) -> TokenSequences:
    return TokenSequences(from_bytes(block["words"][0]), flatten_lists(block["sizes"]))


def _count_ngrams(corpus: DataFrame, order: int, shards: int) -> ShardedTable:
    def extract_training_ngrams(block: Block) -> Arrays:
        sequences = _unpack_sequences(block)
        is_training = flatten_lists(block["training"])
        train_sequences = TokenSequences(
            sequences.words[np.repeat(is_training, sequences.sizes)],
            sequences.sizes[is_training],
        )
        ends, ngrams = train_sequences.ngrams(order)
        return {**ngrams, "count": train_sequences.words[ends] != BEGIN}

    messages = build_messages(
        corpus, extract_training_ngrams, _key_names(order), ["count"], shards
    )
    return ShardedTable.summing(
        messages, corpus.count(), _key_names(order), shards, _COUNT_SCHEMA
    )


def _counts_of_counts(
    table: ShardedTable, max_count: int
) -> tuple[np.ndarray, int, int]:
    """Return the counts of counts up to ``max_count``, and the distinct and total n-gram counts."""
    groups = (
        table.rows.select(explode("count").alias("count"))
        .filter("count > 0")
        .groupBy(least("count", lit(max_count + 1)))
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    frequencies = np.zeros(max_count + 2, np.int64)
    for count, num_ngrams, _ in groups:
        frequencies[count] = num_ngrams
    return (
        frequencies[:-1],
        int(frequencies.sum()),
        sum(occurrences for *_, occurrences in groups),
    )


def _train(
    documents: DataFrame, training: Column, order: int, discount_up_to: int
) -> tuple[KatzModel, DataFrame]:
    if order < 1 or discount_up_to < 1:
        raise ValueError("order and discount_up_to must be at least 1")
    with _materialize_blocks(documents, training) as blocks:
        (num_words,) = (
            blocks.select(explode("sizes").alias("size")).agg(F.sum("size")).first()
        )
        shards = max(MIN_SHARDS, (num_words or 0) // WORDS_PER_SHARD)
        vocabulary = _build_vocabulary(blocks, shards)
        corpus = _with_word_ids(blocks, vocabulary)
    with retry_stalled_tasks(documents.sparkSession):
        return _estimate_model(vocabulary, corpus, order, discount_up_to), corpus


def _estimate_model(
    vocabulary: ShardedTable, corpus: DataFrame, order: int, discount_up_to: int
) -> KatzModel:
    shards = vocabulary.shards
    unigrams = _count_ngrams(corpus, 1, shards)
    frequencies, distinct_tokens, total_tokens = _counts_of_counts(
        unigrams, discount_up_to + 1
    )
    discounts = good_turing_discounts(frequencies)
    # Estimate the number of unseen word types (Chao, 1984).
    unseen_words = max(
        1.0, float(frequencies[1]) * (frequencies[1] - 1) / (2 * (frequencies[2] + 1))
    )
    smoothing = SmoothingParams(
        total_tokens,
        distinct_tokens,
        unseen_words,
        float(frequencies @ discounts),
        (discounts,),
    )
    model = KatzModel(vocabulary, (unigrams,), smoothing)
    for next_order in range(2, order + 1):
        model = _extend_model_order(
            model, _count_ngrams(corpus, next_order, shards), discount_up_to
        )
    return model


def _extend_model_order(
    model: KatzModel, ngrams: ShardedTable, discount_up_to: int
) -> KatzModel:
    """Increase the model order by one, using its current highest-order n-grams as contexts."""
    *lower_order_tables, contexts = model.tables
    ngram_keys = ngrams.keys
    context_keys = contexts.keys
    discounts = good_turing_discounts(_counts_of_counts(ngrams, discount_up_to + 1)[0])

    def extract_suffixes(shard: Block) -> TokenSequences:
        words = np.column_stack([flatten_lists(shard[name]) for name in ngram_keys[1:]])
        return TokenSequences(words.ravel(), np.full(len(words), words.shape[1]))

    def compute_contributions(
        shard: Block, sequences: TokenSequences, token_stats: Arrays
    ) -> pa.RecordBatch:
        counts = flatten_lists(shard["count"])
        return make_single_row_batch(
            block=shard["block"][0].as_py(),
            **{name: flatten_lists(shard[name]) for name in context_keys},
            total=counts,
            freed=discounts.take(counts, mode="clip"),
            covered=token_stats["probability"][np.cumsum(sequences.sizes) - 1],
        )

    def compute_backoff_weights(_: int, sums: Arrays) -> Arrays:
        pseudocount = (sums["total"] > 0) & (sums["freed"] == 0)
        total = sums["total"] + pseudocount
        leftover_mass = (sums["freed"] + pseudocount) / np.maximum(total, 1)
        unseen_mass = np.maximum(1 - sums["covered"], np.finfo(float).eps)
        return {
            "count": sums["count"],
            "total": total,
            "backoff": leftover_mass / unseen_mass,
        }

    def extract_contributions(block: Block) -> Arrays:
        """Return a block's context keys and values to sum, filling missing columns with zeros."""
        zeros = np.zeros_like(flatten_lists(block["word_1"]))
        return {
            name: flatten_lists(block[name]) if name in block.column_names else zeros
            for name in (*columns, "count")
        }

    def build_context_messages(blocks: DataFrame) -> DataFrame:
        return build_messages(
            blocks,
            extract_contributions,
            context_keys,
            [*sum_columns, "count"],
            contexts.shards,
        )

    sum_columns = {"total": "long", "freed": "double", "covered": "double"}
    columns = {**dict.fromkeys(context_keys, "long"), **sum_columns}
    schema = "block long, " + ", ".join(
        f"{name} array<{dtype}>" for name, dtype in columns.items()
    )
    ngram_blocks = ngrams.rows.withColumnRenamed("shard", "block")
    contributions = _evaluate(
        model, ngram_blocks, extract_suffixes, compute_contributions, schema
    )
    context_counts = contexts.rows.withColumn("block", lit(-1).cast("long"))
    messages = build_context_messages(contributions).unionByName(
        build_context_messages(context_counts)
    )
    value_schema = {"count": "long", "total": "long", "backoff": "double"}
    contexts = ShardedTable.summing(
        messages,
        ngrams.shards + 1,
        context_keys,
        contexts.shards,
        value_schema,
        compute_backoff_weights,
    )
    smoothing = replace(model.smoothing, freed=(*model.smoothing.freed, discounts))
    return KatzModel(
        model.vocabulary, (*lower_order_tables, contexts, ngrams), smoothing
    )


def _evaluate(
    model: KatzModel,
    blocks: DataFrame,
    get_sequences: Callable[[Block], TokenSequences],
    build_output: Callable[[Block, TokenSequences, Arrays], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``build_output`` on each block with the ``count`` and ``probability`` of its tokens."""
    smoothing = model.smoothing
    shards = model.vocabulary.shards
    max_order = len(model.tables)

    def extract_ngrams(order: int, block: Block) -> Arrays:
        return get_sequences(block).ngrams(order)[1]

    def lookup_ngram_stats(
        order: int, sequences: TokenSequences, responses: pa.Table
    ) -> Arrays:
        """Return the table values for the n-gram ending at each token, or zeros if absent."""
        ends, ngrams = sequences.ngrams(order)
        columns = ["count"] if order == max_order else ["count", "total", "backoff"]
        stats = align_responses(
            responses.filter(pc.equal(responses["order"], order)),
            ngrams,
            shards,
            columns,
        )
        for name, values in stats.items():
            stats[name] = np.zeros(len(sequences.words), values.dtype)
            stats[name][ends] = values
        return stats

    def compute_probabilities(stats_by_order: list[Arrays]) -> np.ndarray:
        counts = stats_by_order[-1]["count"]
        if len(stats_by_order) == 1:
            return smoothing.word_probabilities(counts)
        # A token's context is the (n - 1)-gram ending at the previous token.
        total, backoff = (
            np.roll(stats_by_order[-2][name], 1) for name in ("total", "backoff")
        )
        discounted_probs = smoothing.discounted(
            len(stats_by_order), counts
        ) / np.maximum(total, 1)
        backoff_probs = np.where(total > 0, backoff, 1) * compute_probabilities(
            stats_by_order[:-1]
        )
        return np.where(counts > 0, discounted_probs, backoff_probs)

    def evaluate_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        sequences = get_sequences(block)
        stats_by_order = [
            lookup_ngram_stats(order, sequences, responses)
            for order in range(1, max_order + 1)
        ]
        token_stats = {
            "count": stats_by_order[0]["count"],
            "probability": compute_probabilities(stats_by_order),
        }
        return pa.table(build_output(block, sequences, token_stats))

    # Materialize the lookups one order at a time, highest first, to limit peak storage use.
    responses = [
        materialize(
            table.answers(blocks, functools.partial(extract_ngrams, order)),
            WIDE_ROW_WRITE_OPTIONS,
        ).withColumn("order", lit(order))
        for order, table in zip(range(max_order, 0, -1), reversed(model.tables))
    ]
    responses = functools.reduce(lambda acc, df: acc.unionByName(df, True), responses)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(evaluate_block, schema)
    )


def _score_corpus(model: KatzModel, corpus: DataFrame) -> DataFrame:
    smoothing = model.smoothing

    def aggregate_scores(
        block: Block, sequences: TokenSequences, token_stats: Arrays
    ) -> pa.RecordBatch:
        token_mask = sequences.words != BEGIN
        starts = sizes_to_offsets(sequences.sizes - 1)[:-1]
        counts = token_stats["count"][token_mask]
        add_one_probs = (counts + 1) / (
            smoothing.tokens + smoothing.distinct_tokens + 1
        )
        return pa.record_batch(
            {
                "doc_id": block["doc_id"][0].values,
                "held_out": ~flatten_lists(block["training"]),
                "n_tokens": sequences.sizes - 1,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), smoothing.tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
                "score": np.add.reduceat(
                    np.log10(token_stats["probability"][token_mask]), starts
                ),
            }
        )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double"
    )
    with retry_stalled_tasks(corpus.sparkSession):
        return materialize(
            _evaluate(model, corpus, _unpack_sequences, aggregate_scores, schema)
        )
