"""Tests that results are unchanged when workers crash mid-task and the tasks are retried."""

import itertools
import os

import pytest
from pyspark import TaskContext

from pingtrail.llm import documents, queries
from tests.support import assert_same_rows, collect_sorted_rows

REPORTS = [
    queries.personal_data,
    queries.near_duplicates,
    queries.secrets,
    queries.packed_pieces,
    queries.stored_tokens,
    queries.quality_scores,
    queries.piece_round_trip,
    queries.exact_duplicates,
]


def inject_worker_failures(spark, monkeypatch, marker_file):
    """Make each Python worker create ``marker_file`` and exit after the first batch of a task's first attempt."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def failing_map_in_arrow(df, function, schema):
        def crash_on_first_attempt(batches):
            if TaskContext.get().attemptNumber() == 0:
                yield from itertools.islice(function(batches), 1)
                marker_file.touch()
                os._exit(1)
            yield from function(batches)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", failing_map_in_arrow)


@pytest.mark.parametrize("report", REPORTS)
def test_report_is_unchanged_after_worker_failures(
    spark, corpus_dir, monkeypatch, tmp_path, report
):
    monkeypatch.setattr(documents, "MODEST_TASK_BYTES", 500_000)
    expected = collect_sorted_rows(report(spark, corpus_dir))
    inject_worker_failures(spark, monkeypatch, tmp_path / "died")
    assert_same_rows(collect_sorted_rows(report(spark, corpus_dir)), expected)
    assert (tmp_path / "died").exists()
