"""Exact deduplication with and without heavy hitters."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pingtrail.llm import exact_dedup, queries
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import assert_same_rows, collect_sorted_rows

HOT_KEY_ROWS = [(100 + i, "HOT" if i % 2 else "hot") for i in range(40)]
ROWS = [*EDGE_CASE_ROWS, (30, "É"), (31, "é"), *HOT_KEY_ROWS, HOT_KEY_ROWS[-1]]


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"a", b"a", *(bytes([n]) for n in range(12))]))
    ),
    st.integers(1, 6),
)
def test_misra_gries_respects_size_and_error_bounds(chunks, counters):
    summary = exact_dedup.misra_gries(
        (pa.array(chunk, pa.binary()) for chunk in chunks), counters
    )
    estimates = dict(zip(*summary.to_pydict().values()))
    exact_counts = Counter(item for chunk in chunks for item in chunk)
    assert len(estimates) <= counters
    assert all(
        0 <= count - estimates.get(item, 0) <= exact_counts.total() / (counters + 1)
        for item, count in exact_counts.items()
    )


def test_heavy_hitters_are_verified_across_partitions(spark):
    row_id = F.col("id")
    label = (
        F.when(row_id % 3 == 0, "third")
        .when(row_id < 2000, "early")
        .when(row_id < 2500, "fewer")
    )
    digests = spark.range(9000, numPartitions=9).select(
        row_id.alias("doc_id"),
        F.coalesce(label, row_id.cast("string")).cast("binary").alias("digest"),
    )
    assert collect_sorted_rows(exact_dedup.find_heavy_hitters(digests, 9)) == [
        (b"early", 1999, 1333),
        (b"third", 8997, 3000),
    ]


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_deduplication_is_independent_of_heavy_hitter_selection(spark, counters):
    expected = []
    for doc_id, text in ROWS:
        normalized = brute_force.ascii_lower(text)
        group = [
            other_id
            for other_id, other_text in ROWS
            if brute_force.ascii_lower(other_text) == normalized
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                keep_id,
                len(group),
                doc_id == keep_id,
                hashlib.sha256(normalized.encode()).digest(),
            )
        )
    docs = make_edge_case_documents(spark, ROWS)
    assert_same_rows(
        collect_sorted_rows(exact_dedup.find_exact_duplicate_groups(docs, counters)),
        expected,
    )

    retained_rows = {
        row for row, expected_row in zip(ROWS, expected) if expected_row[3]
    }
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated
    ) == collect_sorted_rows(make_edge_case_documents(spark, retained_rows))


def test_breaks_id_ties_by_text_regardless_of_row_order(spark):
    rows = [
        (1, "tie"),
        (1, "Tie"),
        (1, "tIE"),
        (None, "none"),
        (None, "NONE"),
        (2, ""),
        (2, None),
    ]
    for ordered in (rows, rows[::-1]):
        deduplicated = exact_dedup.drop_exact_duplicates(
            make_edge_case_documents(spark, ordered)
        )
        assert_same_rows(
            collect_sorted_rows(deduplicated, "doc_id", "text"),
            [(1, "Tie"), (None, "NONE"), (2, None)],
        )


def test_empty_input_returns_no_groups(spark):
    assert exact_dedup.find_exact_duplicate_groups(
        make_edge_case_documents(spark, [])
    ).isEmpty()


def test_report_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(
        collect_sorted_rows(queries.exact_duplicates(spark, corpus_dir)), expected
    )
