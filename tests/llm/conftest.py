"""Vocabulary and tokenizer fixtures for the tokenization tests."""

from __future__ import annotations

import pytest

from tillworks.llm.byte_bpe import Vocabulary
from tillworks.llm.inputs import get_tokenizer_path
from tillworks.llm.queries import BYTE_VOCABULARY, PACKING_TOKENIZER


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(get_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(PACKING_TOKENIZER)
