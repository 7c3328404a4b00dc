"""Test that full-scan jobs shuffle pings once, with no pre-shuffle sort, and that partitioning never affects results."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from pingtrail.operators import chunks, skew
from pingtrail.operators.behaviour import device_exposure
from pingtrail.operators.contacts import ContactRules
from pingtrail.operators.homes import infer_first_ping_homes
from pingtrail.plans.contacts import run_daily_networks
from pingtrail.sources.pings import PING_SCHEMA, PingSource, write_pings
from pingtrail.streaming import jobs
from pingtrail.streaming.contacts import stream_contacts
from pingtrail.streaming.feed import Feed, replay
from pingtrail.streaming.ingest import stream_ingest
from pingtrail.streaming.sessions import stream_sessions
from tests.support import (
    DAY1,
    DAY2,
    X,
    Y,
    Z,
    make_arrow_table,
    make_df,
    sort_rows,
    make_ping,
    collect_sorted_rows,
)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def make_sample_pings():
    """Generate two days of synthetic pings with one hot device ID, duplicates, timestamp ties and null tracts."""
    choice = random.Random(5).choice
    device_ids = ["shared"] * 8 + list("abcdefghijkl")
    seconds = [0, 0, 1, 299, 300, 2100, 3901, 40_000, 86_399]
    return [
        make_ping(
            choice(device_ids),
            choice(seconds),
            choice([X, X, X, Y, Z, None]),
            choice([DAY1, DAY2]),
        )
        for _ in range(400)
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_pre_shuffle_plan(plan):
    assert plan.count("Exchange hashpartitioning") == 1
    return plan.partition("Exchange hashpartitioning")[2]


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table(make_sample_pings(), PING_SCHEMA), tmp_path / "inbox/1.parquet"
    )
    return Feed(spark, str(tmp_path / "inbox"))


@pytest.fixture
def written(monkeypatch):
    """Spy on Parquet writes and return a function that looks up the first DataFrame written under a directory name."""
    dfs_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return lambda dir_name: next(
        df for path, df in dfs_by_path.items() if f"/{dir_name}/" in path
    )


@pytest.fixture
def at_both_sizes(request, monkeypatch, session_setting, tmp_path):
    """Return a runner that checks a job's output is unchanged by hot-key handling and many small tasks and chunks."""

    def run_and_compare(job):
        session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
        baseline_df = job(str(tmp_path / "small"))
        plan = get_executed_plan(baseline_df)
        expected = collect_sorted_rows(baseline_df)
        request.getfixturevalue("as_if_huge")
        monkeypatch.setattr(skew, "TASK_ROWS", 100)
        monkeypatch.setattr(chunks, "CHUNK_BYTES", 3000)
        session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
        assert (
            expected and collect_sorted_rows(job(str(tmp_path / "large"))) == expected
        )
        return plan

    return run_and_compare


def test_sessions_are_read_in_one_scan_and_one_shuffle(feed, at_both_sizes):
    plan = at_both_sizes(lambda output: stream_sessions(feed, output))
    assert plan.count("FileScan") == 1 and "Aggregate" not in get_pre_shuffle_plan(plan)


def test_replay_avoids_sort_and_preserves_session_config(spark, tmp_path, written):
    *_, feed = replay(make_df(spark, make_sample_pings()), str(tmp_path / "inbox"))
    replayed_df = spark.read.parquet(feed.inbox, recursiveFileLookup=True)
    assert collect_sorted_rows(replayed_df) == sort_rows(make_sample_pings())
    assert all(".zstd." in path for path in replayed_df.inputFiles())
    assert (
        int(written("inbox").sparkSession.conf.get(MAX_WRITERS_CONF)) > 3
        and spark.conf.get(MAX_WRITERS_CONF) == "0"
    )


def test_presence_is_aggregated_after_shuffle(feed, at_both_sizes, written):
    at_both_sizes(lambda output: stream_contacts(feed, output, min_residents=2))
    assert "Aggregate" not in get_pre_shuffle_plan(
        get_executed_plan(written("presence"))
    )


def test_ingest_deduplicates_within_batch_and_against_store_in_one_shuffle(
    feed, at_both_sizes, written
):
    at_both_sizes(lambda output: stream_ingest(feed, output))
    plan = get_executed_plan(written("pings"))
    assert "Join" not in plan and "Aggregate" not in get_pre_shuffle_plan(plan)


def test_track_logs_are_sorted_only_after_shuffle(feed, at_both_sizes, written):
    at_both_sizes(lambda output: jobs.stream_od(feed, output))
    for log_name in ("points", "slice_ends"):
        assert "Sort" not in get_pre_shuffle_plan(get_executed_plan(written(log_name)))


def test_dwell_aggregation_and_home_inference_share_one_shuffle(
    feed, at_both_sizes, written
):
    at_both_sizes(lambda output: jobs.stream_counts(feed, output))
    assert not re.search(
        r"Exchange hashpartitioning\(caid.*zone", get_executed_plan(written("counts"))
    )


def test_exposure_uses_one_scan_and_no_join(spark, feed, at_both_sizes):
    plan = at_both_sizes(lambda _: device_exposure(spark.read.parquet(feed.inbox)))
    assert (
        plan.count("FileScan") == 1
        and plan.count("Exchange") == 2
        and "Join" not in plan
    )


def test_pings_are_exploded_into_windows_after_shuffle(
    feed, at_both_sizes, written, tmp_path
):
    (tmp_path / "area.csv").write_text(f"CVEGEO\n{X}\n{Y}\n")
    at_both_sizes(
        lambda output: jobs.stream_occupancy(feed, str(tmp_path / "area.csv"), output)
    )
    plan = get_executed_plan(written("visits"))
    assert plan.index("Generate") < plan.index("Exchange")


def test_first_pings_are_selected_before_any_sort(spark, feed, at_both_sizes):
    pings_df = spark.read.parquet(feed.inbox)
    expected = {}
    for caid, timestamp, _, _, tract, day in sorted(
        make_sample_pings(), key=lambda row: (row[1], not row[4], row[4] or "")
    ):
        expected.setdefault((day, caid), (day, caid, tract, timestamp))
    plan = at_both_sizes(lambda _: infer_first_ping_homes(pings_df))
    assert collect_sorted_rows(infer_first_ping_homes(pings_df)) == sort_rows(
        expected.values()
    )
    assert "MapInArrow" in plan.rpartition("Sort")[2]


def test_visit_network_shuffles_pings_and_panel_once_each(
    spark, feed, at_both_sizes, written
):
    at_both_sizes(
        lambda output: run_daily_networks(
            spark, feed.inbox, output, rules=ContactRules(min_residents=2)
        )
    )
    assert "Exchange" not in get_executed_plan(written("panel"))
    # Execute the query first: the initial plan includes a pruning subquery that Spark drops at runtime.
    written("visits").collect()
    final_plan = get_executed_plan(written("visits")).partition("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final_plan and final_plan.count("Exchange") == 2


def test_month_of_daily_partitions_is_written_without_sort(spark, tmp_path, written):
    write_pings(make_df(spark, make_sample_pings()), str(tmp_path / "pings"))
    assert collect_sorted_rows(
        PingSource(spark, str(tmp_path / "pings")).read()
    ) == sort_rows(make_sample_pings())
    assert (
        int(written("pings").sparkSession.conf.get(MAX_WRITERS_CONF)) > 31
        and spark.conf.get(MAX_WRITERS_CONF) == "0"
    )
