"""Nearest-centroid language identification.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted by spherical k-means, so that its scripts or registers need not share one mean.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is far below the expected value for its language and length.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_distinct,
    isnotnull,
    pmod,
    struct,
    xxhash64,
)

from tillworks.llm import saved
from tillworks.llm.batches import (
    flatten_lists,
    lists,
    map_characters,
    make_single_row_batch,
    slice_texts_by_bytes,
)
from tillworks.llm.inputs import sanitize_text
from tillworks.operators.frames import keep_first, top_per_group

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURES = 1 << 16
MAX_LANGUAGES = 256
TEXTS_PER_CENTROID = 25
CLUSTERING_STEPS = 10

# Added to the code point of a combining mark, which is part of a word but not a letter.
_COMBINING_MARK_OFFSET = 1 << 21
# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_MODEL_KIND = "language identifier"

SparseVector = tuple[np.ndarray, np.ndarray]


def _letter_code(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        _COMBINING_MARK_OFFSET + ord(character)
        if unicodedata.category(character)[0] == "M"
        else 0
    )


def ngram_counts(texts: pa.Array) -> Iterator[SparseVector]:
    """Yield the hashed n-gram indices and counts of each full text, empty if it has no letters.

    Case is ignored, and each run of non-letter characters is treated as one word boundary.
    """
    boundary = np.zeros(1, np.uint32)
    for chunk in slice_texts_by_bytes(texts):
        for codes in map_characters(texts[chunk].to_pylist(), _letter_code):
            if not ((codes > 0) & (codes < _COMBINING_MARK_OFFSET)).any():
                yield np.zeros(0, np.uint32), np.zeros(0, np.int64)
                continue
            codes = np.concatenate([boundary, codes, boundary])
            codes = np.concatenate([boundary, codes[1:][(codes[1:] | codes[:-1]) > 0]])
            hashes = (codes + np.uint32(1)) * _HASH_MULTIPLIER
            ngram_hashes = [hashes[codes > 0]]
            for length in range(1, MAX_NGRAM_LENGTH):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ codes[length:]
                ) * _HASH_MULTIPLIER
                ngram_hashes.append(hashes)
            yield np.unique(np.concatenate(ngram_hashes) >> 16, return_counts=True)


def _unit_vector(ngrams: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngrams
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    return features, weights / max(np.linalg.norm(weights), np.float32(1e-30))


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model with one ``centroids`` column per ``languages`` and ``noise`` entry.

    A short text is a noisy sample of its language, so its expected cosine similarity is lower:
    1 / sqrt(1 + noise / n) for n distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    noise: np.ndarray

    def judge(self, ngrams: SparseVector, tolerance: float) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity, and whether it is rejected."""
        num_ngrams = len(ngrams[0])
        if not num_ngrams or not self.languages:
            return UNDETERMINED, 0.0, not num_ngrams
        features, weights = _unit_vector(ngrams, self.idf)
        cosines = weights @ self.centroids[features]
        nearest = int(cosines.argmax())
        cosine = min(float(cosines[nearest]), 1.0)
        expected = (1 + self.noise[nearest] / num_ngrams) ** -0.5
        return (
            self.languages[nearest],
            cosine,
            bool(cosine + num_ngrams**-0.5 < tolerance * expected),
        )


def save(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory that ``load`` can read."""
    num_centroids = len(model.languages)
    centroids = lists(model.centroids.T.ravel(), [FEATURES] * num_centroids)
    centroids_df = spark.createDataFrame(
        pa.table({"place": np.arange(num_centroids), "centroid": centroids})
    )
    metadata = {
        "idf": model.idf.tolist(),
        "languages": model.languages,
        "noise": model.noise.tolist(),
    }
    saved.write(spark, path, _MODEL_KIND, metadata, {"centroids": centroids_df})


def load(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save``."""
    metadata = saved.read_metadata(spark, path, _MODEL_KIND)
    return LanguageModel(
        np.array(metadata["idf"], np.float32),
        _centroid_matrix(
            saved.table(spark, path, "centroids").toArrow().sort_by("place")
        ),
        tuple(metadata["languages"]),
        np.array(metadata["noise"]),
    )


def _centroid_matrix(centroids: pa.Table) -> np.ndarray:
    return np.ascontiguousarray(
        flatten_lists(centroids["centroid"]).reshape(-1, FEATURES).T
    )


def _inverse_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Compute IDF over all texts. Each task emits one row per feature, plus its document count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[FEATURES] += len(batch)
            for features, _ in ngram_counts(batch["text"]):
                doc_freqs[features] += 1
        seen = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"feature": seen, "texts": doc_freqs[seen]})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    features, totals = (
        partial_counts_df.groupBy("feature").sum("texts").toArrow().columns
    )
    doc_freqs = np.zeros(FEATURES + 1)
    doc_freqs[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:FEATURES]))).astype(
        np.float32
    )


def spherical_k_means(
    vectors: list[SparseVector], num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of each cluster's unit vectors, as columns, and the cluster assignments.

    Clusters below a fifth of the balanced size are dropped so that outliers do not get a centroid.
    """

    def sum_by_cluster(labels: np.ndarray) -> np.ndarray:
        sums = np.zeros((FEATURES, labels.max() + 1), np.float32)
        for (features, weights), cluster in zip(vectors, labels):
            sums[features, cluster] += weights
        return sums

    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(CLUSTERING_STEPS):
        sums = sum_by_cluster(labels)
        dot_products = np.array(
            [weights @ sums[features] for features, weights in vectors]
        )
        cosines = dot_products / np.linalg.norm(sums, axis=0)
        sizes = np.bincount(cosines.argmax(axis=1), minlength=sums.shape[1])
        prev_labels, labels = labels, cosines[
            :, sizes * num_clusters * 5 >= len(vectors)
        ].argmax(axis=1)
        if (labels == prev_labels).all():
            break
    return sum_by_cluster(labels), labels


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language by hash.

    A prefilter keeps about twice the sample size, so only those rows are shuffled to one task.
    """
    hashed_df = labelled_df.withColumn("draw", xxhash64("text"))
    counts = hashed_df.groupBy("lang").agg(count_distinct("draw").alias("texts"))
    counts = counts.limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    with_counts_df = hashed_df.join(
        broadcast(labelled_df.sparkSession.createDataFrame(counts)), "lang"
    )
    prefiltered_df = with_counts_df.filter(pmod("draw", "texts") < 2 * sample_size + 32)
    deduplicated_df = keep_first(prefiltered_df, ["lang", "draw"], ["text"])
    return top_per_group(deduplicated_df, ["lang"], ["draw"], sample_size, "place")


def train(
    documents: DataFrame, centroids: int = 4, max_examples: int = 1000
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies use all such rows. Up to ``centroids`` centroids are fitted per language,
    within a single task, on at most ``max_examples`` distinct texts. To bound the model size,
    raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = documents.select(col("lang").cast("string"), sanitize_text()).filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_df)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        texts = examples.sort_by("draw")["text"].combine_chunks()
        vectors = [_unit_vector(ngrams, idf) for ngrams in ngram_counts(texts)]
        num_ngrams = [len(features) for features, _ in vectors]
        num_clusters = min(centroids, max(1, len(vectors) // TEXTS_PER_CENTROID))
        sums, labels = spherical_k_means(vectors, num_clusters)
        norms = np.linalg.norm(sums, axis=0)

        # Leave-one-out similarity: exclude each text from its cluster to simulate unseen data.
        dot_products = np.array(
            [
                weights @ sums[features, c]
                for (features, weights), c in zip(vectors, labels)
            ],
            float,
        )
        cosines = (dot_products - 1) / np.sqrt(
            np.maximum(norms[labels] ** 2 - 2 * dot_products + 1, 1e-3)
        )
        noise = float(np.median((np.clip(cosines, 1e-3, 1) ** -2 - 1) * num_ngrams))
        lang = examples["lang"][0].as_py()
        rows = [
            make_single_row_batch(lang=lang, noise=noise, centroid=centroid)
            for centroid in (sums / norms).T
        ]
        return pa.Table.from_batches(rows)

    centroid_table = (
        _sample_per_language(labelled_df, max_examples)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, noise double, centroid array<float>")
        .toArrow()
        .sort_by("lang")
    )
    return LanguageModel(
        idf,
        _centroid_matrix(centroid_table),
        tuple(centroid_table["lang"].to_pylist()),
        centroid_table["noise"].to_numpy(),
    )


def identify(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.35
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` for each full ``text``.

    A text with n distinct n-grams is rejected if its score is below ``tolerance`` times the
    expected score by more than 1 / sqrt(n), a margin for sampling noise. Rejected texts still get
    the nearest language, and ties are broken alphabetically. Null texts and texts without letters
    are labelled ``und``, scored 0 and rejected. A model with no languages labels all other texts
    ``und`` as well, but does not reject them.

    Predictions depend only on ``text``. All rows, including duplicates, and columns are preserved;
    the three output columns are overwritten if present. Empty input gives an empty result.
    """
    passthrough_df = documents.drop("lang_pred", "score", "rejected")
    predictions_df = passthrough_df.select(
        struct("*").alias("row"), _predict_language(model, tolerance).alias("verdict")
    )
    return predictions_df.select("row.*", "verdict.*")


def filter_identified(
    documents: DataFrame, model: LanguageModel, tolerance: float = 0.35
) -> DataFrame:
    """Filter out the rows that ``identify`` would reject, leaving the columns unchanged."""
    return documents.filter(~_predict_language(model, tolerance)["rejected"])


def _predict_language(model: LanguageModel, tolerance: float) -> Column:
    fields = [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("rejected", pa.bool_()),
    ]

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.judge(ngrams, tolerance) for ngrams in ngram_counts(texts)]
        return pa.array(predictions, pa.struct(fields))

    return predict(sanitize_text())
