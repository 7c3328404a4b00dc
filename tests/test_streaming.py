"""Tests for the streaming jobs with out-of-order pings and restarts between and within micro-batches."""

import os
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pingtrail.plans.intake import merge_late_pings
from pingtrail.sources.days import Days
from pingtrail.sources.pings import LATE_PING_SCHEMA, PING_SCHEMA
from pingtrail.streaming import ingest, jobs
from pingtrail.streaming.batch_log import BatchLog
from pingtrail.streaming.contacts import stream_contacts
from pingtrail.streaming.export import export_live, read_live
from pingtrail.streaming.feed import Feed, replay
from pingtrail.streaming.ingest import stream_ingest
from pingtrail.streaming.sessions import stream_sessions
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    X,
    Y,
    Z,
    make_arrow_table,
    get_file_mtimes,
    make_df,
    midnight_epoch,
    make_ping,
    collect_sorted_rows,
    make_device_pings,
)

JOBS = ["ingest", "homes", "counts", "od", "occupancy", "contacts", "sessions"]
NEXT_YEAR = date(2021, 3, 15)
START = midnight_epoch(DAY1)


@pytest.fixture
def feed(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(spark, str(tmp_path / "inbox"), files_per_batch=1)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def job(request, tmp_path):
    """Return the requested streaming job as a callable taking a feed and an output directory."""
    (tmp_path / "area.csv").write_text(f"CVEGEO\n{X}\n{Y}\n")
    return {
        "ingest": stream_ingest,
        "homes": jobs.stream_homes,
        "counts": jobs.stream_counts,
        "od": jobs.stream_od,
        "occupancy": lambda feed, output: jobs.stream_occupancy(
            feed, str(tmp_path / "area.csv"), output
        ),
        "contacts": lambda feed, output: stream_contacts(feed, output, min_residents=2),
        "sessions": stream_sessions,
    }[request.param]


def write_inbox_files(feed, *batches):
    """Write one Parquet file per batch to the inbox, with increasing modification times."""
    for rows in batches:
        file_number = len(os.listdir(feed.inbox)) + 1
        path = f"{feed.inbox}/{file_number}.parquet"
        pq.write_table(make_arrow_table(rows, PING_SCHEMA), path)
        os.utime(path, (file_number, file_number))


def crash_after_publishing(monkeypatch, job):
    """Run ``job`` and inject a failure after a micro-batch writes its output but before Spark commits it."""
    original_in_batches = Feed.in_batches

    def failing_in_batches(feed, stream_df, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_in_batches(feed, stream_df, process_and_fail)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Feed, "in_batches", failing_in_batches)
        job()


def test_ingest_deduplicates_across_batches_and_restarts(
    spark, feed, output, monkeypatch
):
    unlocated_ping = make_ping("a", 5, None)
    null_id_ping = make_ping(None, 1, X)
    write_inbox_files(feed, [unlocated_ping, unlocated_ping, null_id_ping])
    stream_ingest(feed, output)
    write_inbox_files(
        feed, [unlocated_ping, make_ping("a", 5, X), make_ping("a", 5, X, DAY2)]
    )
    crash_after_publishing(monkeypatch, lambda: stream_ingest(feed, output))
    assert collect_sorted_rows(stream_ingest(feed, output)) == [
        make_ping("a", 5, X),
        make_ping("a", 5, X, DAY2),
        unlocated_ping,
    ]
    assert os.path.isdir(f"{output}/pings/year=2020/month=03/day=16")
    assert collect_sorted_rows(spark.read.parquet(f"{output}/quarantine")) == [
        null_id_ping
    ]


def test_late_ping_with_earlier_timestamp_updates_home(feed, output, monkeypatch):
    write_inbox_files(feed, [make_ping("a", 50, X), make_ping("b", 50, X)])
    assert collect_sorted_rows(jobs.stream_homes(feed, output), "caid", "cvegeo") == [
        ("a", X),
        ("b", X),
    ]
    write_inbox_files(
        feed,
        [make_ping("a", -10, None), make_ping("b", 60, Y), make_ping("c", 0, Z, DAY4)],
    )
    crash_after_publishing(monkeypatch, lambda: jobs.stream_homes(feed, output))
    expected = [
        (DAY1, "b", X, START + 50),
        (DAY4, "c", Z, midnight_epoch(DAY4)),
        (DAY1, "a", None, START - 10),
    ]
    write_inbox_files(feed, [make_ping("c", 9, X, DAY4)])
    assert collect_sorted_rows(jobs.stream_homes(feed, output)) == expected


def test_ingest_stores_or_quarantines_every_row_and_supports_merging_late_pings(
    spark, feed, output, tmp_path
):
    future_ping = make_ping("s", 0, X, NEXT_YEAR)
    undated_ping = (*make_ping("u", 0, X)[:-1], None)
    late_ping = make_ping("a", 0, X)
    on_time_pings = [make_ping("a", 0, X, day) for day in (DAY2, DAY3, DAY4)]
    write_inbox_files(
        feed,
        [future_ping, undated_ping],
        *([row] for row in on_time_pings),
        [late_ping, on_time_pings[0]],
    )
    assert collect_sorted_rows(stream_ingest(feed, output)) == [
        late_ping,
        *on_time_pings,
        future_ping,
    ]
    assert collect_sorted_rows(
        spark.read.schema(PING_SCHEMA).parquet(f"{output}/quarantine")
    ) == [undated_ping]

    corrected_ping = make_ping("a", 0, Y)
    late_df = make_df(
        spark,
        [(1, datetime(2020, 3, 20, tzinfo=timezone.utc), *corrected_ping)],
        LATE_PING_SCHEMA,
    )
    late_df.write.parquet(str(tmp_path / "late"))
    merge_late_pings(spark, str(tmp_path / "late"), f"{output}/pings")
    assert collect_sorted_rows(stream_ingest(feed, output)) == [
        corrected_ping,
        *on_time_pings,
        future_ping,
    ]


@pytest.mark.parametrize("job", JOBS, indirect=True)
def test_out_of_order_batches_match_single_batch(spark, feed, output, tmp_path, job):
    rng = random.Random(7)
    seconds = [
        -5,
        0,
        1,
        299,
        300,
        899,
        900,
        2700,
        4500,
        17_999,
        18_000,
        40_000,
        86_399,
        86_500,
    ]
    rows = [
        make_ping(
            rng.choice("abcdefgh"),
            rng.choice(seconds),
            rng.choice([X, X, Y, Z, None]),
            day,
        )
        for day in rng.choices([DAY1, DAY2, DAY3], k=210)
    ]
    write_inbox_files(
        feed,
        [make_ping("stray", 0, X, NEXT_YEAR), *rows[:70]],
        rows[70:140],
        [*rows[140:], *rows[:10]],
    )
    single_batch_rows = collect_sorted_rows(
        job(Feed(spark, feed.inbox), str(tmp_path / "at-once"))
    )
    assert (
        single_batch_rows
        and collect_sorted_rows(job(feed, output)) == single_batch_rows
    )


@pytest.mark.parametrize("job", JOBS, indirect=True)
def test_small_batch_does_not_rescan_or_rewrite_full_day(
    feed, output, monkeypatch, job
):
    rng = random.Random(8)
    device_ids = ["shared"] * 150 + [str(i) for i in range(300)]
    day2_pings = [
        make_ping(
            rng.choice(device_ids), rng.randrange(86_400), rng.choice([X, Y]), DAY2
        )
        for _ in range(15_000)
    ]
    write_inbox_files(
        feed, [*(make_ping(caid, 0, X) for caid in device_ids), *day2_pings]
    )
    job(feed, output)
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(output).items()
        if path.endswith(".parquet")
    }
    lookup_dfs = []

    def spy_on(lookup):
        return lambda *args: lookup_dfs.append(lookup(*args)) or lookup_dfs[-1]

    monkeypatch.setattr(BatchLog, "before", spy_on(BatchLog.before))
    monkeypatch.setattr(ingest, "stored_around", spy_on(ingest.stored_around))
    write_inbox_files(
        feed, [make_ping(caid, 7201, Y, DAY2) for caid in ("shared", "7")]
    )
    job(feed, output)
    assert mtimes_before.items() < get_file_mtimes(output).items()
    assert sum(df.count() for df in lookup_dfs) < len(day2_pings) / 10
    for plan in (
        df._jdf.queryExecution().executedPlan().toString()
        for df in lookup_dfs
        if df.inputFiles()
    ):
        assert (
            "shelf," in plan.partition("PushedFilters")[2]
            or "OrEqual(utc_timestamp" in plan
        )


def test_idle_date_is_compacted_and_still_accepts_updates(
    spark, feed, output, tmp_path
):
    compacting_feed = Feed(spark, feed.inbox, files_per_batch=1, compact_after=1)
    write_inbox_files(
        feed,
        [make_ping("a", 50, X), make_ping("b", 50, X)],
        [make_ping("a", 40, Y)],
        [make_ping("a", 0, X, DAY2)],
    )
    jobs.stream_homes(compacting_feed, output)
    assert all(
        "generation=1" in file
        for file in read_live(spark, output, Days.of([DAY1])).inputFiles()
    )
    write_inbox_files(feed, [make_ping("b", 10, Z)])
    jobs.stream_homes(compacting_feed, output)
    export_live(spark, output, str(tmp_path / "plain"), Days.of([DAY1]))
    exported_df = spark.read.parquet(str(tmp_path / "plain"))
    assert collect_sorted_rows(exported_df) == [
        (DAY1, "a", Y, START + 40),
        (DAY1, "b", Z, START + 10),
    ]


def test_superseded_home_is_retracted_from_counts(feed, output, monkeypatch):
    write_inbox_files(feed, make_device_pings("a", ("01:00", X), ("04:00", X)))
    assert collect_sorted_rows(jobs.stream_counts(feed, output)) == [(DAY1, "09002", 1)]
    write_inbox_files(feed, make_device_pings("a", ("02:00", Y), ("02:30", Y)))
    crash_after_publishing(monkeypatch, lambda: jobs.stream_counts(feed, output))
    assert collect_sorted_rows(jobs.stream_counts(feed, output)) == [(DAY1, "09003", 1)]


def test_late_intermediate_ping_splits_existing_move(feed, output):
    assert jobs.stream_od(feed, output).isEmpty()
    write_inbox_files(
        feed,
        make_device_pings("a", (10, X), (30, Z))
        + make_device_pings("b", (0, X), (9, Y)),
        [make_ping(None, 0, X)],
        [make_ping("a", 20, Y)],
    )
    assert collect_sorted_rows(jobs.stream_od(feed, output).drop("obs_date")) == [
        ("09_002", "09_003", 2),
        ("09_003", "15_002", 1),
    ]


def test_occupancy_counts_distinct_devices_per_window_across_batches(
    feed, output, tmp_path
):
    (tmp_path / "area.csv").write_text(f"CVEGEO\n{X}\n{X}\n")
    write_inbox_files(
        feed,
        [make_ping("a", 0, X), make_ping("a", 0, Y)],
        [make_ping("a", 300, X), make_ping("b", 899, X)],
    )
    occupancy_df = jobs.stream_occupancy(feed, str(tmp_path / "area.csv"), output)
    expected = [(-600, 1, 1), (-300, 2, 1), (0, 3, 2), (300, 2, 2), (600, 1, 1)]
    assert (
        collect_sorted_rows(
            occupancy_df, occupancy_df.start_ts - START, "num_pings", "devices"
        )
        == expected
    )


def test_contacts_use_final_homes_from_previous_day(feed, output, monkeypatch):
    write_inbox_files(feed, [make_ping("a", 50, Z), make_ping("b", 50, Y)])
    assert stream_contacts(feed, output, min_residents=1).isEmpty()
    write_inbox_files(
        feed,
        [
            make_ping("a", 10, X),
            make_ping("a", 299, Z, DAY2),
            make_ping("new", 5, Z, DAY2),
        ],
    )
    crash_after_publishing(
        monkeypatch, lambda: stream_contacts(feed, output, min_residents=1)
    )
    write_inbox_files(
        feed,
        [
            make_ping("b", 0, Z, DAY2),
            make_ping("b", 300, Z, DAY2),
            *make_device_pings("a", (1, Z), (2, Z), day=DAY4),
        ],
    )
    expected = [(DAY2, X, X, Z, 1), (DAY2, Y, X, Z, 1), (DAY2, Y, Y, Z, 1)]
    assert (
        collect_sorted_rows(stream_contacts(feed, output, min_residents=1)) == expected
    )


def test_late_ping_from_previous_day_updates_dependent_contacts(feed, output):
    write_inbox_files(
        feed,
        [make_ping("a", 50, X), make_ping("a", 0, Z, DAY2), make_ping("b", 1, Z, DAY2)],
    )
    assert stream_contacts(feed, output, min_residents=1).isEmpty()
    write_inbox_files(feed, [make_ping("b", 50, Y), make_ping("a", 10, Y)])
    assert collect_sorted_rows(stream_contacts(feed, output, min_residents=1)) == [
        (DAY2, Y, Y, Z, 4)
    ]


def test_sessions_merge_on_late_pings_and_span_midnight(feed, output):
    write_inbox_files(
        feed, make_device_pings("a", (0, X), (3600, Y), (5401, X), (86000, None))
    )
    assert stream_sessions(feed, output).count() == 4
    write_inbox_files(
        feed,
        [make_ping("a", 1800, X), make_ping("a", 1400, Z, DAY2)],
        [make_ping("b", 0, X, DAY4)],
        [make_ping("b", 9, X, DAY4)],
    )
    assert collect_sorted_rows(stream_sessions(feed, output)) == [
        ("a", START, START + 3600, 3, 2),
        ("a", START + 5401, START + 5401, 1, 1),
        ("a", START + 86000, START + 87800, 2, 1),
        ("b", midnight_epoch(DAY4), midnight_epoch(DAY4) + 9, 2, 1),
    ]
    write_inbox_files(feed, [make_ping("a", 4000, Z)])
    assert collect_sorted_rows(stream_sessions(feed, output))[0] == (
        "a",
        START,
        START + 5401,
        5,
        3,
    )
    with pytest.raises(ValueError, match="gap of 1800"):
        stream_sessions(feed, output, gap_seconds=60)


def test_replay_preserves_date_order_and_splits_dates_across_batches(spark, tmp_path):
    rows = [
        make_ping("a", second, X, DAY1 + timedelta(days=offset))
        for offset in range(3)
        for second in range(40)
    ]
    cumulative_counts = [
        dict(
            collect_sorted_rows(
                spark.read.parquet(feed.inbox, recursiveFileLookup=True)
                .groupBy("obs_date")
                .count()
            )
        )
        for feed in replay(make_df(spark, rows), str(tmp_path / "inbox"))
    ]
    assert [sorted(counts) for counts in cumulative_counts] == [
        [DAY1, DAY2],
        [DAY1, DAY2, DAY3],
        [DAY1, DAY2, DAY3],
    ]
    assert (
        cumulative_counts[0][DAY1] == 40
        and cumulative_counts[0][DAY2] < 40
        and cumulative_counts[1][DAY2] == 40
    )
    assert sum(cumulative_counts[2].values()) == len(rows)
