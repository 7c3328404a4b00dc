"""Model-based quality scoring: a conditional random field (CRF) scores each line, aggregated per document.

A document's score is the length-weighted mean probability that its lines are good, which equals the expected
fraction of its characters in good lines.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_texts,
    offsets_to_parent_indices,
    make_text_udf,
)
from pingtrail.llm.crf import ChainCrf
from pingtrail.llm.documents import select_texts, text_or_empty
from pingtrail.llm.line_features import (
    FEATURES,
    LineFeatures,
    extract_line_features,
    with_neighbour_features,
)

MIN_SCORE = 0.3
# Limits on the labelled documents, and the lines taken from them, used for training. Each line takes 80 bytes.
MAX_DOCUMENTS = 10_000
MAX_LINES = 100_000


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF over the features of each line and its two neighbours."""

    field: ChainCrf

    def judge(self, texts: pa.Array) -> tuple[LineFeatures, np.ndarray]:
        """Return the line features of ``texts`` and the probability that each line is good."""
        lines = extract_line_features(texts)
        return lines, self.field.marginals(
            with_neighbour_features(lines.features, lines.offsets), lines.offsets
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1. A text without words scores 0."""
        lines, good_probs = self.judge(texts)
        text_indices = offsets_to_parent_indices(lines.offsets)
        total_chars, good_chars = (
            np.bincount(text_indices, lines.characters * weight, len(texts))
            for weight in (1.0, good_probs)
        )
        return pa.array(np.minimum(good_chars / np.maximum(total_chars, 1), 1.0))

    def to_json(self) -> str:
        """Serialize the model to JSON so it can be stored and applied to other corpora."""
        return json.dumps(
            {
                "weights": self.field.weights.tolist(),
                "transitions": self.field.transitions.tolist(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Deserialize a model written by ``to_json``."""
        return cls(
            ChainCrf(
                **{name: np.array(values) for name, values in json.loads(text).items()}
            )
        )


def _sample_labelled_lines(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect the lines of a deterministic sample of labelled documents, ordered independently of input partitioning."""

    def featurize(texts: pa.Array) -> Columns:
        lines = extract_line_features(texts)
        rows = to_binary_array(
            lines.features.astype("<f4").ravel(),
            len(FEATURES) * np.arange(len(lines.features) + 1),
        )
        return {"lines": pa.ListArray.from_arrays(lines.offsets, rows)}

    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    min_quality = F.min("quality").cast("int").alias("good")
    doc_labels = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        min_quality
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id", "text"))
    )
    featurized = map_texts(
        texts, featurize, "draw bigint, good int, lines array<binary>"
    )
    lines = featurized.select(
        "draw", "good", F.posexplode("lines").alias("place", "features")
    ).distinct()
    return lines.orderBy("draw", "place").limit(max_lines).toArrow()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_lines: int = MAX_LINES,
) -> QualityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Every line inherits its document's label. About half of the documents are concatenated to the previous one, so
    that the CRF also sees label transitions within a chain and learns to label lines individually.

    Null and invalid labels are ignored, and conflicting labels resolve to bad. Duplicate rows count once.
    With no labelled lines, the model is uninformative and scores every non-blank text 0.5.
    """
    lines = _sample_labelled_lines(docs, labels, max_documents, max_lines)
    features = (
        flatten_bytes(lines["features"].combine_chunks())[0]
        .view("<f4")
        .reshape(-1, len(FEATURES))
    )
    is_chain_start = (lines["place"].to_numpy() == 0) & (
        lines["draw"].to_numpy() % 2 == 0
    )
    offsets = np.unique([0, *np.flatnonzero(is_chain_start), len(lines)])
    return QualityModel(
        ChainCrf.fit(
            with_neighbour_features(features, offsets),
            offsets,
            lines["good"].to_numpy(),
        )
    )


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, lines`` per row, with each non-blank line's 0-based ``number``, ``characters`` and ``good``."""

    def label_batch(texts: pa.Array) -> Columns:
        lines, good_probs = model.judge(texts)
        predictions = pa.StructArray.from_arrays(
            [lines.numbers, lines.characters, good_probs],
            ["number", "characters", "good"],
        )
        return {"lines": pa.ListArray.from_arrays(lines.offsets, predictions)}

    schema = "doc_id bigint, lines array<struct<number: bigint, characters: bigint, good: double>>"
    return map_texts(select_texts(docs), label_batch, schema)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row, computed from its text alone and without a shuffle.

    An empty or null text scores 0. Rows are scored independently, so null and duplicate ids pass through.
    """
    return map_texts(
        select_texts(docs),
        lambda texts: {"score": model.scores(texts)},
        "doc_id bigint, score double",
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``."""
    return docs.filter(
        make_text_udf(docs.sparkSession, model.scores, "double")(text_or_empty())
        >= min_score
    )
