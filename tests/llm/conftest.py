"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from channelbook.llm.bpe import WORD_BPE_FILE, load_word_vocabulary
from channelbook.llm.corpus import resolve_vocabulary_path
from channelbook.sources.sinks import materialize
from tests.llm.documents import EDGE_CASE_ROWS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents stored in two files, with extra columns to test name collisions."""
    return with_conflicting_columns(
        materialize(make_corpus(spark, EDGE_CASE_ROWS).repartition(2), "odd")
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    """An empty corpus."""
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    """The word BPE vocabulary used by the jobs."""
    return load_word_vocabulary()


@pytest.fixture(scope="session")
def library():
    """Reference ``tokenizers.Tokenizer`` with the same vocabulary, used for expected token IDs."""
    return Tokenizer.from_file(str(resolve_vocabulary_path(WORD_BPE_FILE)))
