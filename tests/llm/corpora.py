"""Synthetic test documents and embeddings, plus edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = {
    "en": "the ing an er on st wh ea ou nd ly".split(),
    "de": "sch ung ein keit ä ß ber zu ge tz pf".split(),
    "fr": "eau é que ment oi è aux elle ç vi ré".split(),
    "ru": "ст но ва ко ени пр ый то ра ли".split(),
}

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Same row twice"),
    (9004, "Same row twice"),
    (9004, "Same id, another text"),
    (None, "No id at all"),
    (9005, "ÄÖÜ İ Σ 漢字 🙂 e\u0301 no\u00a0break \x00 \x1c\x85 it's  12345\n\n"),
]


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate synthetic sentences in which short words are the most frequent."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 1, 2, 3, 4])))
        suffix = rng.choice([".", ".\n"]) if i % 9 == 8 or i == num_words - 1 else ""
        words.append((word if i % 9 else word.capitalize()) + suffix)
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0d]+", lowercased)


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], conflicting_cols: str = ""
) -> DataFrame:
    """Create a documents DataFrame with a dummy column for each name in ``conflicting_cols``."""
    return add_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows), conflicting_cols
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an embeddings DataFrame with dummy columns that collide with vector search columns."""
    df = make_df(spark, "vec_id long, embedding array<double>", rows)
    return add_conflicting_columns(
        df, "vector block partition query_id rank score floor"
    )


def add_conflicting_columns(df: DataFrame, col_names: str) -> DataFrame:
    """Add the named dummy columns plus one with a dotted name, and repartition into three."""
    dummy_cols = [lit("extra").alias(name) for name in (*col_names.split(), "with.dot")]
    return df.select("*", *dummy_cols).repartition(3)
