"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages except the last
preserve their input columns. See the operators in ``pingtrail.llm`` for how null, empty and very long texts,
duplicate rows, empty tables and extra columns are handled.

Usage: python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pingtrail.llm.corpus import (
    fit_corpus_quality_model,
    read_corpus,
    build_training_sequences,
)
from pingtrail.llm.exact_dedup import drop_exact_duplicates
from pingtrail.llm.packing import explode_pieces
from pingtrail.llm.quality_model import filter_by_quality_score
from pingtrail.llm.secret_scan import redact_secrets
from pingtrail.llm.simhash import SimHashRules, drop_near_duplicates
from pingtrail.session import build_session
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty documents and those rejected by the line-level quality classifier fitted on the corpus labels."""
    return filter_by_quality_score(docs, fit_corpus_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimHashRules(shingle_words=4, radius=4))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents. Return one row per document chunk, with its ids and position in a sequence."""
    return explode_pieces(build_training_sequences(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, checkpointing each as Parquet, and return the final stage's output.

    Results are written to scratch space, or to numbered directories under ``output``. Each directory is moved into
    place only after its stage completes, so a rerun with the same ``output`` skips completed stages.
    """
    output_dir = Folder(spark, output or scratch_path(spark, "corpus"))
    docs = read_corpus(spark, sf_dir)
    for stage_number, (stage_name, stage) in enumerate(STAGES, 1):
        if not output_dir.has(result_dir := f"{stage_number}_{stage_name}"):
            with scratch_scope(spark), output_dir.staging() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    output_dir / f"{staging_dir}/{result_dir}"
                )
                output_dir.move(f"{staging_dir}/{result_dir}", result_dir)
        docs = spark.read.parquet(output_dir / result_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.corpus, options.output)
