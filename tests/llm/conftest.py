"""Fixtures for the published tokenizers, loaded from ``TOKENIZER_DIR``, and for inspecting physical plans."""

import pytest

from tests.helpers import get_formatted_plan
from tillcast.llm import queries
from tillcast.llm.subwords import read_tokenizer


@pytest.fixture(scope="session")
def word_tokenizer():
    return read_tokenizer(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return read_tokenizer(queries.BYTE_TOKENIZER)


@pytest.fixture
def plans_behind(stored_plans):
    """Return a function that concatenates the physical plans of all Parquet writes so far and of a given DataFrame."""
    return lambda df: "\n".join([*stored_plans, get_formatted_plan(df)])
