"""Shared sample corpus and vocabulary fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from pingtrail.llm import corpus
from pingtrail.llm.word_cache import read_vocabulary

settings.register_profile(
    "repeatable", deadline=None, database=None, derandomize=True, max_examples=150
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def corpus_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_labels(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


@pytest.fixture(scope="session")
def word_vocabulary():
    return read_vocabulary(corpus.SEQUENCE_VOCABULARY)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return read_vocabulary(corpus.SHARD_VOCABULARY)


@pytest.fixture(scope="session")
def piece_model():
    return read_vocabulary(corpus.PIECE_MODEL)
