"""Shared tokenizer fixtures backed by public vocabularies."""

import pytest
from tokenizers import Tokenizer

from tipscope.llm import recipe


@pytest.fixture(scope="session")
def tokenizer_file():
    return recipe.resolve_tokenizer_path(recipe.TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a whole text directly and appends the end-of-text token id."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [
        recipe.END_ID
    ]
