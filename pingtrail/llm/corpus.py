"""A folder that holds ``documents.parquet`` and the ``labels.parquet`` of some of its documents."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.packing import pack_documents
from pingtrail.llm.quality_model import QualityModel, train_quality_model
from pingtrail.llm.word_cache import read_vocabulary

# Vocabulary files in $TOKENIZER_DIR, with an end-of-document token id for those that do not define one.
SEQUENCE_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_END_ID = 1
SHARD_VOCABULARY = "byte_bpe_50k.json"
SHARD_END_ID = 0
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, including all their columns."""
    return spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))


def is_held_out() -> Column:
    """Return a predicate for documents in the 20% held-out test split."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the corpus labels, excluding the held-out split."""
    labels = spark.read.parquet(posixpath.join(data_dir, "labels.parquet"))
    return train_quality_model(
        read_corpus(spark, data_dir), labels.filter(~is_held_out())
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences using the training vocabulary and sequence length."""
    return pack_documents(
        docs, read_vocabulary(SEQUENCE_VOCABULARY), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
