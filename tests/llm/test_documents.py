"""Tests that document partitioning is balanced and preserves every row, even with skewed ids or texts."""

from collections import Counter

import pytest

from pingtrail.llm import documents
from tests.support import collect_sorted_rows

NUM_ROWS = 3000


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("by_range", [False, True])
@pytest.mark.parametrize(
    "doc_id, text",
    [("NULL", "md5(string(id))"), ("7", "md5(string(id))"), ("7", "md5('')")],
)
def test_spreads_skewed_or_null_ids_across_partitions(
    spark, monkeypatch, by_range, doc_id, text
):
    monkeypatch.setattr(documents, "MODEST_TASK_BYTES", 10_000)
    docs = spark.range(NUM_ROWS, numPartitions=20).selectExpr(
        f"if(id % 3 = 0, {doc_id}, id) AS doc_id",
        f"if(id % 3 = 0, {text}, md5(string(id))) AS text",
    )
    partitioned = documents.partition_documents(docs, by_range).collect()
    assert Counter((row.doc_id, row.text) for row in partitioned) == Counter(
        collect_sorted_rows(docs)
    )
    assert max(Counter(row.part for row in partitioned).values()) < NUM_ROWS / 5
    if by_range:
        sort_keys = [
            (row.part, -1 if row.doc_id is None else row.doc_id) for row in partitioned
        ]
        assert all(list(column) == sorted(column) for column in zip(*sort_keys))
