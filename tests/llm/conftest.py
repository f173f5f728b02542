"""Fixtures for the corpus operator tests."""

from collections.abc import Callable

import pytest

from tabforest.llm.queries import END_ID, WORD_TOKENIZER
from tabforest.llm.token_stream import load_tokenizer
from tabforest.llm.workers import read_vocabulary


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text with ``tokenizers`` and appends ``END_ID``."""
    tokenizer = load_tokenizer(read_vocabulary(WORD_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
