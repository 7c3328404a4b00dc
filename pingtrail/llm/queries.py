"""Reports on a corpus directory. They output counts and checksums instead of texts and token ids, to compare runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm import corpus
from pingtrail.llm.corpus import read_corpus
from pingtrail.llm.exact_dedup import find_exact_duplicate_groups
from pingtrail.llm.packing import explode_pieces
from pingtrail.llm.pii import SEED_KINDS, find_personal_data
from pingtrail.llm.quality_model import MIN_SCORE, score_documents
from pingtrail.llm.quality_rules import BASE_THRESHOLDS, evaluate_quality_rules
from pingtrail.llm.secret_scan import BASE_RULES, find_secrets
from pingtrail.llm.sentence_pieces import encode_documents
from pingtrail.llm.simhash import find_near_duplicate_groups
from pingtrail.llm.token_shards import read_documents, write_token_shards
from pingtrail.llm.word_cache import TOKEN_ID, read_vocabulary
from pingtrail.sources.scratch import scratch_path


def _format_spans(spans: Column, start_field: str = "start") -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span[start_field], span["end"]),
        ),
    )


def _span_summary(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the per-kind counts and checksum of ``base_spans``, and all spans as ``kind:start:end``."""

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's seed counts per kind, and its seed and bootstrapped spans ordered by kind and start."""
    spans = F.col("spans")
    kinds = F.array(*map(F.lit, SEED_KINDS))
    by_kind = F.flatten(
        F.transform(
            kinds, lambda kind: F.filter(spans, lambda span: span["kind"] == kind)
        )
    )
    seeds = F.filter(spans, lambda span: span["seed"])
    n_discovered = (F.size(spans) - F.size(seeds)).cast("long").alias("n_discovered")
    detections = find_personal_data(read_corpus(spark, data_dir)).withColumn(
        "spans", by_kind
    )
    return detections.select(
        "doc_id", *_span_summary(spans, seeds, SEED_KINDS), n_discovered
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts for the three base rules, all its matches, and the secret spans in them."""
    spans = F.col("spans")
    kinds = [rule.kind for rule in BASE_RULES]
    summary = _span_summary(
        spans, F.filter(spans, lambda span: span["kind"].isin(kinds)), kinds
    )
    detections = find_secrets(read_corpus(spark, data_dir))
    return detections.select(
        "doc_id", *summary, _format_spans(spans, "secret_start").alias("secret_spans")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document deduplication keeps."""
    groups = find_exact_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, text_sha256
    FROM (
        SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
               AS text_sha256
        FROM documents
    ) WINDOW equal AS (PARTITION BY text_sha256)"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the training sequences, with a checksum of its token ids."""
    return explode_pieces(
        corpus.build_training_sequences(read_corpus(spark, data_dir))
    ).drop("ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write grammar-compressed shards, read them back, and report each document's location, size and checksum."""
    shards_path = scratch_path(spark, "tokens")
    vocabulary = read_vocabulary(corpus.SHARD_VOCABULARY)
    write_token_shards(
        read_corpus(spark, data_dir), shards_path, vocabulary, corpus.SHARD_END_ID
    )
    return (
        read_documents(spark, shards_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted quality score and whether its label was held out from training."""
    scores = score_documents(
        read_corpus(spark, data_dir), corpus.fit_corpus_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scores.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is too short or repetitive, and the result of all quality rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.array(*(F.lit(rule.name) for rule in BASE_THRESHOLDS))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.concat_ws(",", "failed_rules").alias("failed_rules")
    results = evaluate_quality_rules(read_corpus(spark, data_dir))
    return results.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with checksums of the token ids and the decoded text."""
    encoded = encode_documents(
        read_corpus(spark, data_dir),
        read_vocabulary(corpus.PIECE_MODEL),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        (F.length("ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
