"""Fixtures for the corpus operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candlemill.llm.queries import BYTE_TOKENIZER
from candlemill.llm.tokenizing import get_tokenizer_path
from tests.builders import settings
from tests.llm.corpora import SMALL_BATCH_SETTINGS


@pytest.fixture
def in_small_pieces(spark: SparkSession) -> Iterator[None]:
    """Force even small groups of rows to span Arrow batch and partition boundaries."""
    with settings(spark, SMALL_BATCH_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_corpus(sample_market: str) -> str:
    """The folder of sample tables, which also holds documents and embeddings."""
    return sample_market


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path: str):
    """Return a reference encoder that maps a full text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
