"""Test the CRF against exhaustive enumeration of label sequences, and the classifier on held-out labels."""

import itertools
import statistics
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pingtrail.llm import corpus, quality_model, queries
from pingtrail.llm.crf import ChainCrf
from pingtrail.llm.line_features import (
    FEATURES,
    extract_line_features,
    with_neighbour_features,
)
from pingtrail.llm.quality_model import QualityModel, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import make_df, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int"
OFFSETS = np.array([0, 0, 4, 5, 5, 8])


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return corpus.fit_corpus_quality_model(spark, corpus_dir)


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return rng.normal(size=(8, 3)), rng.normal(size=7)


def make_crf(parameters):
    return ChainCrf(parameters[:3], parameters[3:].reshape(2, 2))


def test_marginals_and_likelihood_match_exhaustive_enumeration(chains):
    features, parameters = chains
    crf = make_crf(parameters)
    label_sequences = np.array(list(itertools.product([0, 1], repeat=8)))
    steps = np.array([step for step in range(7) if step + 1 not in OFFSETS])
    transition_scores = crf.transitions[
        label_sequences[:, steps], label_sequences[:, steps + 1]
    ]
    scores = label_sequences @ features @ crf.weights + transition_scores.sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    assert crf.marginals(features, OFFSETS) == pytest.approx(
        probabilities @ label_sequences
    )
    assert crf.loss(features, OFFSETS, label_sequences[77])[0] == pytest.approx(
        -np.log(probabilities[77])
    )


def test_gradient_matches_finite_differences(chains):
    (features, parameters), labels = chains, np.array([1, 1, 0, 1, 0, 0, 0, 1])
    loss, gradient = make_crf(parameters).loss(features, OFFSETS, labels)
    perturbed_losses = [
        make_crf(parameters + 1e-6 * unit_vector).loss(features, OFFSETS, labels)[0]
        for unit_vector in np.eye(7)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-4
    )


def test_line_features_match_known_values():
    lines = extract_line_features(
        pa.array(["", "Aé 12 ## ##\n \nthe end.\nthe end.", "the end."])
    )
    assert (lines.offsets.tolist(), lines.numbers.tolist()) == (
        [0, 0, 3, 4],
        [0, 2, 3, 0],
    )
    assert lines.characters.tolist() == [8, 7, 7, 7]
    features = dict(zip(FEATURES, lines.features.T))
    assert features["repeats_earlier_line"].tolist() == [0, 0, 1, 0]
    assert features["ends_a_sentence"].tolist() == [0, 1, 1, 1]
    assert (
        features["symbol_share"][0]
        == 2 * features["digit_share"][0]
        == 4 * features["upper_case_share"][0]
        > 0
    )
    assert features["letterless_word_share"][0] == pytest.approx(
        3 * features["stutter_share"][0]
    )
    assert (features["repeated_pair_share"] > 0).tolist() == [False, False, True, False]


def test_neighbour_features_do_not_cross_document_boundaries():
    features = with_neighbour_features(
        np.array([[5.0], [6.0], [7.0]]), np.array([0, 0, 2, 3, 3])
    )
    assert features.tolist() == [
        [5, 1, 0, 0, 6, 1],
        [6, 1, 5, 1, 0, 0],
        [7, 1, 0, 0, 0, 0],
    ]


def test_document_score_is_length_weighted_mean_of_line_scores(
    spark, model, sample_texts, sample_labels
):
    good_text = next(
        text
        for doc_id, text in sample_texts.items()
        if sample_labels.get(doc_id) and len(text) > 2000
    )
    # Synthetic low-quality lines.
    low_quality_text = "\n".join(
        " ".join(f"{word}###" for word in prose(seed, words=40).split())
        for seed in range(3)
    )
    docs_df = make_documents(spark, [(1, f"{good_text}\n\n{low_quality_text}")])
    lines = quality_model.label_lines(docs_df, model).first().lines
    assert [line.good > 0.5 for line in lines] == [True] * (len(lines) - 3) + [
        False
    ] * 3
    weighted_mean = statistics.fmean(
        [line.good for line in lines], [line.characters for line in lines]
    )
    assert quality_model.score_documents(docs_df, model).first().score == pytest.approx(
        weighted_mean
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    restored_model = QualityModel.from_json(model.to_json())
    expected_scores = [
        restored_model.scores(pa.array([text or ""]))[0].as_py()
        for _, text in EDGE_CASE_ROWS
    ]
    scored_rows = quality_model.score_documents(
        make_edge_case_documents(spark).coalesce(1), model
    ).collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        expected_scores
    ) and expected_scores[:3] == [0, 0, 0]
    expected_rows = [
        row for row, score in zip(EDGE_CASE_ROWS, expected_scores) if score >= 0.3
    ]
    filtered_df = quality_model.filter_by_quality_score(
        make_edge_case_documents(spark), model
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        make_edge_case_documents(spark, expected_rows)
    )
    assert (
        expected_rows
        and quality_model.score_documents(
            make_edge_case_documents(spark, []), model
        ).isEmpty()
    )


def test_training_is_unaffected_by_edge_case_labels_and_partitioning(spark):
    docs_df = make_edge_case_documents(spark)
    clean_labels = [(5, 1), (9, 0), (10, 1)]
    edge_case_labels = [
        *clean_labels,
        (9, 1),
        (5, 1),
        (4, None),
        (None, 1),
        (6, 7),
        (404, 0),
        (1, 0),
    ]
    baseline_model = train_quality_model(
        docs_df.dropDuplicates(["doc_id"]), make_df(spark, clean_labels, LABEL_SCHEMA)
    )
    assert (
        train_quality_model(
            docs_df.repartition(5), make_df(spark, edge_case_labels, LABEL_SCHEMA)
        ).to_json()
        == baseline_model.to_json()
    )
    untrained_model = train_quality_model(docs_df, make_df(spark, [], LABEL_SCHEMA))
    assert untrained_model.scores(pa.array(["any text", ""])).to_pylist() == [0.5, 0]


def test_held_out_labels_do_not_leak_into_training(
    spark, model, corpus_dir, sample_labels, tmp_path
):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, label in sample_labels.items()
    ]
    make_df(spark, flipped_labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus.read_corpus(spark, corpus_dir).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus.fit_corpus_quality_model(spark, str(tmp_path)).to_json()
        == model.to_json()
    )


def test_quality_scores_query_has_high_held_out_recall_for_both_classes(
    spark, corpus_dir, sample_texts, sample_labels
):
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and sample_labels.get(row.doc_id) == label
        ]
        assert statistics.mean(is_correct) >= 0.9
