"""Test validity intervals and the as-of join against a replay of the blocklist history for each capture."""

import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest

from pingtrail.llm import url_filter
from tests.llm.support import get_executed_plan
from tests.support import make_df, sort_rows, collect_sorted_rows

ENTRIES_SCHEMA = (
    "target string, action string, listed_on date, expires_on date, category string"
)
CAPTURES_SCHEMA = "number int, url string, fetched_at timestamp"


def day(day_offset):
    return None if day_offset is None else date(2022, 1, 1) + timedelta(days=day_offset)


def make_timestamp(day_offset, seconds=0):
    return datetime(2022, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=day_offset, seconds=seconds
    )


def entries(spark, *rows):
    dated_rows = [
        (target, action, day(start), day(end), category)
        for target, action, start, end, category in rows
    ]
    return make_df(spark, dated_rows, ENTRIES_SCHEMA)


def get_blocked_flags(spark, blocklist_df, *fetches):
    captures_df = make_df(
        spark, [(i, *fetch) for i, fetch in enumerate(fetches)], CAPTURES_SCHEMA
    )
    return [
        is_blocked
        for _, is_blocked in collect_sorted_rows(
            url_filter.classify_captures(captures_df, blocklist_df), "number", "blocked"
        )
    ]


def test_builds_validity_intervals_from_dated_entries(spark):
    history_rows = [
        ("A.example", "block", 0, None, "spam"),
        ("a.example/", "remove", 10, None, None),
    ]
    history_rows += [
        ("a.example", "block", 20, 25, "malware"),
        ("http://a.example", " Allow", 30, None, None),
    ]
    same_day_rows = [
        ("b.example", "remove", 5, None, None),
        ("b.example", "block", 5, 7, "y"),
    ]
    same_day_rows += [("b.example", "block", 5, 9, "x")] * 2
    invalid_rows = [
        (None, "block", 0, None, None),
        ("", "block", 0, None, None),
        ("c.example", None, 0, None, None),
    ]
    invalid_rows += [
        ("c.example", "ban", 0, None, None),
        ("c.example", "block", None, None, None),
    ]
    invalid_rows += [("c.example", "block", 3, 3, None)]
    intervals_df = url_filter.build_validity_intervals(
        entries(spark, *history_rows, *same_day_rows, *invalid_rows)
    )
    assert collect_sorted_rows(intervals_df.drop("host_depth", "path_depth")) == [
        ("a.example", "block", "malware", day(20), day(25)),
        ("a.example", "block", "spam", day(0), day(10)),
        ("b.example", "block", "x", day(5), day(9)),
        ("a.example", "allow", None, day(30), None),
    ]


def test_intervals_start_and_end_at_midnight_utc(spark):
    blocklist_df = entries(
        spark,
        ("a.example", "block", 10, 300, None),
        ("a.example", "block", 400, None, None),
    )
    timestamps = [
        make_timestamp(10, -1),
        make_timestamp(10),
        make_timestamp(300, -1),
        make_timestamp(300),
        make_timestamp(9000),
        make_timestamp(-30_000),
    ]
    assert get_blocked_flags(
        spark, blocklist_df, *(("a.example", timestamp) for timestamp in timestamps)
    ) == [False, True, True, False, True, False]


def test_most_specific_entry_takes_precedence_and_only_whole_segments_match(spark):
    actions = {
        "a.example": "block",
        "open.a.example": "allow",
        "open.a.example/ads": "block",
        "[::1]": "block",
    }
    blocklist_df = entries(
        spark, *((target, action, 0, None, None) for target, action in actions.items())
    )
    expected = {
        "HTTPS://user:word@WWW.A.example.:8080/x?y#z": True,
        "https://nota.example/": False,
        "https://a.example.org/": False,
        "https://a.example@b.example/?from=a.example": False,
        "https://x.open.a.example/adsense": False,
        "https://open.a.example//ads/1?page=2": True,
        "http://[::1]:80/": True,
        f"https://{'x.' * 5000}a.example{'/y' * 5000}": True,
    }
    assert get_blocked_flags(
        spark, blocklist_df, *((url, make_timestamp(1)) for url in expected)
    ) == list(expected.values())


@pytest.mark.usefixtures("as_if_huge")
def test_classification_matches_blocklist_replay_with_host_skew(spark):
    rng = random.Random(5)
    targets = ["example", "a.example", "a.example/p", "b.example", "x.a.example"]
    changes = sorted(
        rng.sample([(start, target) for start in range(600) for target in targets], 80)
    )
    rows = [
        (
            target,
            rng.choice(url_filter.ACTIONS),
            start,
            rng.choice([None, start + 9, start + 200]),
            None,
        )
        for start, target in changes
    ]
    hosts = ["x.a.example"] * 3 + ["a.example", "b.example", "other.test"]
    fetches = [
        (rng.choice(hosts), rng.choice(["/", "/p/"]), rng.randrange(-50, 900))
        for _ in range(900)
    ]

    def is_blocked_as_of(host, path, fetch_day):
        latest_entries = {
            target: (action, end)
            for target, action, start, end, _ in rows
            if start <= fetch_day
        }
        unexpired = {
            target: action
            for target, (action, end) in latest_entries.items()
            if end is None or fetch_day < end
        }
        active = {
            target: action for target, action in unexpired.items() if action != "remove"
        }
        matching_targets = [
            target for target in active if f".{target}/" in f".{host}{path}"
        ]
        return (
            active.get(
                max(
                    matching_targets,
                    key=lambda target: (target.count("."), len(target)),
                    default=None,
                )
            )
            == "block"
        )

    captures = [
        (f"http://{host}{path}", make_timestamp(fetch_day))
        for host, path, fetch_day in fetches
    ]
    blocked_flags = get_blocked_flags(spark, entries(spark, *rows), *captures)
    assert (
        blocked_flags == [is_blocked_as_of(*fetch) for fetch in fetches]
        and len(set(blocked_flags)) == 2
    )


def test_preserves_rows_and_columns_of_edge_case_captures(spark):
    blocklist_df = entries(spark, ("a.example", "block", 0, None, "spam"))
    schema = f"{CAPTURES_SCHEMA}, entry int, fetched_on int, target int, day int, category int"
    fetches = [
        (1, None, make_timestamp(1)),
        (2, "", make_timestamp(1)),
        (None, "a.example", None),
    ]
    fetches += [(4, "a.example", make_timestamp(1))] * 2
    captures_df = make_df(
        spark, [(*fetch, 1, 2, None, 4, 5) for fetch in fetches], schema
    )
    classified_df = url_filter.classify_captures(captures_df, blocklist_df)
    expected = [
        (1, False, None, 1),
        (2, False, None, 1),
        (None, False, None, 1),
        *[(4, True, "spam", 1)] * 2,
    ]
    assert collect_sorted_rows(
        classified_df, "number", "blocked", "category", "entry"
    ) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )
    assert collect_sorted_rows(
        url_filter.drop_blocked(captures_df, blocklist_df)
    ) == collect_sorted_rows(captures_df.filter("number IS DISTINCT FROM 4"))
    assert url_filter.drop_blocked(captures_df, entries(spark)).count() == 5
    assert url_filter.classify_captures(
        make_df(spark, [], CAPTURES_SCHEMA), blocklist_df
    ).isEmpty()
