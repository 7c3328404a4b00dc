"""Test seed PII detection against reference regexes, and context-based discovery of other identifiers.

All addresses and numbers are synthetic test data.
"""

import hashlib
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pingtrail.llm import pii, queries
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import sort_rows, collect_sorted_rows

TEXT_FRAGMENTS = [*"a_@.-+ \n()é0", "1.2", "256", "b.c", "555 0100", "4111111111111111"]


def find_seed_mentions(text):
    return sorted(mention[:3] for mention in pii.extract_mentions(text) if mention.kind)


def discover_entities(spark, texts, **rule_overrides):
    pii_rows = pii.find_personal_data(
        make_documents(spark, enumerate(texts)), pii.BootstrapRules(**rule_overrides)
    ).collect()
    spans = (
        (texts[row.doc_id], span)
        for row in pii_rows
        for span in row.spans
        if not span.seed
    )
    return {(span.kind, text[span.start : span.end]) for text, span in spans}


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_seed_mentions_match_reference_regexes(text):
    assert find_seed_mentions(text) == sorted(brute_force.find_pii(text))


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 a@b.c_d@e.f", [("email", 2, 7), ("email", 7, 13)]),
        ("x@y@z.org", [("email", 2, 9)]),
        ("999.1.1.1.1 and 0001.2.3.255", [("ip", 16, 28)]),
        (
            "4111 1111-1111 1111, 4111111111111112, 7 4111111111111111",
            [("card", 0, 19)],
        ),
        ("+1 (202) 555-0100. +12345678", [("phone", 0, 17)]),
    ],
)
def test_invalid_match_is_dropped_without_retry(text, expected):
    assert find_seed_mentions(text) == expected


@pytest.mark.parametrize(
    "unit", ["a", "1", "a@", "1.", "1 ", "+1", "a-", "_", "a[at]", "(1", "a-1)"]
)
def test_extraction_avoids_quadratic_time_on_repetitive_text(unit):
    start_time = time.process_time()
    pii.extract_mentions(f"1 {unit * 100_000} @")
    assert time.process_time() - start_time < 5


def test_bootstrapping_discovers_more_entities_in_later_rounds(spark):
    obfuscated_emails = [f"user{i} [at] example [dot] org" for i in range(40)]
    texts = [f"Write to person{i}@example.org" for i in range(160)]
    texts += [f"write to {address}" for address in obfuscated_emails] + [
        f"Mailbox: {address}" for address in obfuscated_emails
    ]
    texts += [
        "mailbox: kim_at_example",
        "I met KIM_AT_EXAMPLE there.",
        "Write to them about part x-20001.",
    ]
    first_round_entities = {("email", address) for address in obfuscated_emails}
    assert discover_entities(spark, texts, rounds=1) == first_round_entities
    assert discover_entities(spark, texts) == first_round_entities | {
        ("email", "kim_at_example"),
        ("email", "KIM_AT_EXAMPLE"),
    }


@pytest.mark.usefixtures("as_if_huge")
def test_bootstrapping_ignores_duplicate_seeds_and_generic_contexts(spark):
    texts = ["Ring +1 202 555 0100"] * 100 + ["Ring 555-0199"]
    texts += [f"the 10.0.0.{i}" for i in range(30)] + [
        f"the item_{i}" for i in range(30)
    ]
    texts += [f"Tel. +1 202 555 01{i}" for i in range(10, 40)] + ["Tel. (202) 555-0177"]
    assert discover_entities(spark, texts) == {("phone", "(202) 555-0177")}


def test_edge_case_rows_get_spans_from_their_own_text(spark):
    rows = [*EDGE_CASE_ROWS, (None, "10.1.1.1"), (10, "another text under the same id")]
    pii_rows = pii.find_personal_data(make_edge_case_documents(spark, rows)).collect()
    spans = [
        (row.doc_id, sorted((span.kind, span.start, span.end) for span in row.spans))
        for row in pii_rows
    ]
    assert sort_rows(spans) == sort_rows(
        (doc_id, sorted(brute_force.find_pii(text))) for doc_id, text in rows
    )
    assert pii.find_personal_data(make_edge_case_documents(spark, [])).isEmpty()


def test_masking_changes_only_pii_and_lengths(spark):
    def mask_known_pii(text):
        return text and text.replace("ann@mail.example.org", "[EMAIL]").replace(
            "10.0.0.1", "[IP]"
        )

    overlapping_row = (11, "to 10.2.3.4@mail.example.org.")
    expected = [
        *((doc_id, mask_known_pii(text)) for doc_id, text in EDGE_CASE_ROWS),
        (11, "to [IP]."),
    ]
    masked_df = pii.mask_personal_data(
        make_edge_case_documents(spark, [*EDGE_CASE_ROWS, overlapping_row])
    )
    assert collect_sorted_rows(masked_df) == collect_sorted_rows(
        make_edge_case_documents(spark, expected)
    )


def test_personal_data_query_on_sample_corpus(spark, corpus_dir, sample_texts):
    def build_expected_row(doc_id, text):
        spans = brute_force.find_pii(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert collect_sorted_rows(queries.personal_data(spark, corpus_dir)) == sorted(
        build_expected_row(*row) for row in sample_texts.items()
    )
