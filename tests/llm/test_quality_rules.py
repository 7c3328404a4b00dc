"""Test text counts against a pure Python reference, and quality thresholds at their boundary values."""

import random
import re

from pingtrail.llm import queries
from pingtrail.llm.documents import WORD
from pingtrail.llm.quality_rules import (
    Threshold,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)
from tests.support import sort_rows, collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def get_failed_rules(spark, texts, *thresholds):
    evaluated_df = evaluate_quality_rules(
        make_documents(spark, enumerate(texts)), *thresholds
    )
    return [
        failed_rules
        for _, failed_rules in collect_sorted_rows(
            evaluated_df, "doc_id", "failed_rules"
        )
    ]


def test_counts_match_reference_for_edge_case_and_random_texts(spark):
    rng, fragments = random.Random(4), [
        "a",
        "a",
        "b",
        "1",
        "\x01",
        "é#",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        " ",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n % 90))) for n in range(500)),
    ]
    expected = [
        (doc_id, *brute_force.text_counts(text).values()) for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        evaluate_quality_rules(make_edge_case_documents(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
    ) == sort_rows(expected)


def test_each_rule_flags_only_its_own_violation(spark):
    # Synthetic texts that each violate exactly one rule.
    words = prose(1).split()
    lines = prose(1).split("\n")
    failing_text_by_rule = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words * 2),
        "odd_word_length": " ".join(
            word if len(word) < 4 else word * 4 for word in words
        ),
        "many_symbols": " ".join(
            word if len(word) < 4 else f"#{word}" for word in words
        ),
        "few_stop_words": " ".join(f"{word}x" for word in words),
        "few_letter_words": " ".join(
            f"{word} {1000 + i}" for i, word in enumerate(words)
        ),
        "repeated_lines": "".join(f"{line}\n{'menu' * 40}\n" for line in lines),
        "mostly_bullets": "\n".join(f"- {line}" for line in lines),
        "many_cut_off_lines": "\n".join(f"{line}.." for line in lines),
    }
    failed_rules = get_failed_rules(
        spark, [prose(1), " ".join(words[:50]), *failing_text_by_rule.values()]
    )
    assert failed_rules == [[], [], *([name] for name in failing_text_by_rule)]


def test_thresholds_are_inclusive_and_zero_denominator_passes(spark):
    thresholds = [Threshold("symbols", "n_symbols", "n_words", least=0.25, most=0.5)]
    failed_rules = get_failed_rules(
        spark, ["a b c #", "a #", "a b c d #", "# # a", None], thresholds
    )
    assert failed_rules == [[], [], ["symbols"], ["symbols"], []]
    assert get_failed_rules(spark, [""], []) == [[]]


def test_filtering_keeps_all_columns(spark):
    expected_rows = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50]
    assert collect_sorted_rows(
        filter_by_quality_rules(make_edge_case_documents(spark))
    ) == collect_sorted_rows(make_edge_case_documents(spark, expected_rows))
    assert (
        filter_by_quality_rules(make_edge_case_documents(spark, [])).isEmpty()
        and evaluate_quality_rules(make_edge_case_documents(spark, [])).isEmpty()
    )


def test_plan_splits_text_once_without_python_udfs_or_shuffle(spark, corpus_dir):
    plan = get_executed_plan(queries.rule_verdicts(spark, corpus_dir).filter("kept"))
    assert (
        len(re.findall(rf"regexp_extract_all\(text#\d+, {re.escape(WORD)}", plan)) == 1
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_rule_verdicts_query_on_sample_corpus(
    spark, corpus_dir, sample_texts, sample_labels
):
    rows = queries.rule_verdicts(spark, corpus_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert {name: row[name] for name in COUNT_COLUMNS} == brute_force.text_counts(
            sample_texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (
            not row.base_failed and sample_labels.get(row.doc_id, row.kept) == 1
        )
