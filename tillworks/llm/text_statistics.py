"""Language-independent surface statistics computed over full texts."""

from __future__ import annotations

import unicodedata
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillworks.llm.batches import map_characters, slice_texts_by_bytes

# Standard sentence punctuation. All other punctuation counts as symbols.
SENTENCE_MARKS = ".,;:'\"()-‘’“”«»–—、。，"
EMPHATIC_MARKS = "!?！？"
LINE_ENDINGS = tuple('.!?"”。！？')

# Repeats are counted within windows of this many words, since any long text repeats many words.
WINDOW_SIZE = 40

SPACE, LOWER, UPPER, DIGIT, SENTENCE_MARK, EMPHATIC_MARK, SYMBOL = range(7)


def _classify_character(character: str) -> int:
    if character.isspace():
        return SPACE
    if unicodedata.category(character)[0] in "LM":
        return UPPER if character.isupper() else LOWER
    if character.isnumeric():
        return DIGIT
    if character in SENTENCE_MARKS:
        return SENTENCE_MARK
    return EMPHATIC_MARK if character in EMPHATIC_MARKS else SYMBOL


def _compute_statistics(text: str, kinds: np.ndarray) -> dict[str, float]:
    """Compute one text's statistics. Ratios of 0/0 are 0, so empty text yields all zeros."""
    kind_counts = np.bincount(kinds, minlength=SYMBOL + 1).tolist()
    words = text.split()
    lines = list(filter(None, map(str.strip, text.splitlines())))
    n_distinct = sum(
        len(set(words[i : i + WINDOW_SIZE])) for i in range(0, len(words), WINDOW_SIZE)
    )
    n_letters = kind_counts[LOWER] + kind_counts[UPPER]
    n_visible = len(text) - kind_counts[SPACE]
    per_character, per_word, per_line = (
        1 / max(n, 1) for n in (n_visible, len(words), len(lines))
    )
    return {
        "words": len(words),
        "word_length": n_visible * per_word,
        "words_per_line": len(words) * per_line,
        "letter_share": n_letters * per_character,
        "capital_share": kind_counts[UPPER] / max(n_letters, 1),
        "digit_share": kind_counts[DIGIT] * per_character,
        "symbol_share": kind_counts[SYMBOL] * per_character,
        "symbols_per_word": kind_counts[SYMBOL] * per_word,
        "sentence_marks_per_word": kind_counts[SENTENCE_MARK] * per_word,
        "emphatic_marks_per_word": kind_counts[EMPHATIC_MARK] * per_word,
        "repeated_word_share": (len(words) - n_distinct) * per_word,
        "doubled_word_share": sum(map(eq, words, words[1:])) * per_word,
        "top_word_share": max(Counter(words).values(), default=0) * per_word,
        "repeated_line_share": (len(lines) - len(set(lines))) * per_line,
        "finished_line_share": sum(line.endswith(LINE_ENDINGS) for line in lines)
        * per_line,
    }


STATISTICS = tuple(_compute_statistics("", np.zeros(0, int)))


def statistics(text: Column) -> Column:
    """Return a struct with a double for each of ``STATISTICS``; the text must not be null."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        rows = []
        for span in slice_texts_by_bytes(texts):
            chunk = texts[span].to_pylist()
            rows += map(
                _compute_statistics, chunk, map_characters(chunk, _classify_character)
            )
        return pa.array(rows, pa.struct([(name, pa.float64()) for name in STATISTICS]))

    return compute_batch_statistics(text)
