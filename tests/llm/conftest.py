"""Shared fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from hintlens.llm.queries import TOKENIZER
from hintlens.llm.tokens import Vocabulary
from tests.llm import samples


@pytest.fixture
def odd(spark):
    return samples.add_conflicting_columns(
        samples.table(spark, samples.make_edge_case_documents())
    )


@pytest.fixture
def empty(spark):
    return samples.table(spark, [])


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.load(spark, TOKENIZER)


@pytest.fixture(scope="session")
def token_ids():
    """Return a function that encodes a full text to token IDs directly with the tokenizer."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
