"""Shared document and tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from playfactor.llm.queries import WORD_VOCABULARY
from playfactor.llm.tokens import Vocabulary, tokenizer_file
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_docs(spark):
    return corpora.documents(spark, corpora.EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(tokenizer_file(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def library_ids():
    """Reference encoder that converts a whole text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def small_texts(small):
    """Document texts of the small dataset, keyed by ``doc_id``."""
    return dict(
        small.spark.read.parquet(small.path("documents"))
        .select("doc_id", "text")
        .collect()
    )
