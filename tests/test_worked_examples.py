"""Tests for the core operators on small inputs with hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from pingtrail.functions import zones
from pingtrail.functions.zones import BARE_MUNICIPALITY, MUNICIPALITY, TRACT
from pingtrail.operators import contacts, counts, homes, prepare, travel, visits
from pingtrail.operators.tracks import moves, stays
from pingtrail.plans.counts import COUNT_METHODS
from tests.support import (
    DAY1,
    DAY2,
    X,
    Y,
    Z,
    assert_same_rows,
    make_df,
    midnight_epoch,
    make_ping,
    collect_sorted_rows,
    make_device_pings,
)

SIX_DEVICE_PINGS = [
    *make_device_pings(
        "a", ("00:10", Y), ("01:00", X), ("03:00", X), ("09:00", Y), ("18:00", X)
    ),
    *make_device_pings("b", ("01:00", X), ("01:30", X), ("05:00", Z), ("07:00", Z)),
    *make_device_pings("c", ("02:00", Y), ("10:00", X)),
    *make_device_pings("d", ("08:00", Z)),
    *make_device_pings(
        "e", ("00:00", None), ("09:00", X), ("10:00", None), ("11:00", Y)
    ),
    *make_device_pings("f", ("00:30", Y), ("01:00", Y), ("02:00", X), ("02:30", X)),
]
COUNTS_SCHEMA = "obs_date date, cve_mun_full string, num_dispositivos bigint"
CLUSTERS_SCHEMA = "cvegeo string, cluster_label string"
HOMES_SCHEMA = "obs_date date, caid string, cvegeo string"


@pytest.fixture(scope="module")
def pings(spark):
    return make_df(spark, SIX_DEVICE_PINGS)


def collect_tract_by_device(df):
    return dict(collect_sorted_rows(df, "caid", "cvegeo"))


def test_first_ping_home_may_be_null_unless_unlocated_pings_are_skipped(pings):
    assert collect_tract_by_device(homes.infer_first_ping_homes(pings)) == {
        "a": Y,
        "b": X,
        "c": Y,
        "d": Z,
        "e": None,
        "f": Y,
    }
    assert (
        collect_tract_by_device(
            homes.infer_first_ping_homes(pings, skip_unlocated=True)
        )["e"]
        == X
    )
    assert collect_sorted_rows(
        homes.home_summary(homes.infer_first_ping_homes(pings), "cvegeo")
    ) == [(DAY1, 6, 3)]


def test_timestamp_ties_resolve_to_smallest_code_with_nulls_last(spark):
    tied_df = make_df(spark, make_device_pings("a", (5, Y), (5, None), (5, X)))
    assert collect_tract_by_device(homes.infer_first_ping_homes(tied_df)) == {"a": X}


def test_outside_visitor_home_is_first_allowlisted_tract(spark):
    allowlist_df = make_df(spark, [(X,), (X,), (None,)], "cvegeo string")
    filtered_df = prepare.restrict_to_zones(
        make_df(
            spark, make_device_pings("a", ("01:00", Z), ("02:00", None), ("09:00", X))
        ),
        allowlist_df,
    )
    assert collect_sorted_rows(filtered_df) == [make_ping("a", "09:00", X)]
    assert collect_tract_by_device(homes.infer_first_ping_homes(filtered_df)) == {
        "a": X
    }


def test_night_home_depends_on_window_and_requires_two_consecutive_pings(pings):
    assert collect_tract_by_device(homes.night_homes(pings, TRACT, 5)) == {
        "a": X,
        "b": X,
        "f": X,
    }
    assert collect_tract_by_device(homes.night_homes(pings, TRACT, 8)) == {
        "a": X,
        "b": Z,
        "f": X,
    }


def test_hybrid_home_falls_back_to_first_located_ping(pings):
    homes_df = homes.hybrid_homes(pings, TRACT)
    assert collect_tract_by_device(homes_df) == {
        "a": X,
        "b": X,
        "c": Y,
        "d": Z,
        "e": X,
        "f": X,
    }
    assert collect_sorted_rows(homes_df.filter("method = 'night'"), "caid") == [
        ("a",),
        ("b",),
        ("f",),
    ]


def test_dwell_includes_zero_gaps_and_excludes_gaps_crossing_night_boundaries(spark):
    rows = (
        make_device_pings("repeat", (9, X), (9, X))
        + make_device_pings("late", ("04:00", X), ("05:00", X))
        + make_device_pings("early", (-1, X), (7, X))
    )
    dwell_df = homes.compute_night_dwell(make_df(spark, rows), TRACT, [5])
    assert collect_sorted_rows(dwell_df, "caid", "tiempo_total") == [("repeat", 0)]


def test_local_night_window_is_one_hour_shorter_at_dst_start(spark):
    day = date(2020, 4, 5)
    boundary_pings = [
        make_ping("a", second, X, day)
        for second in (6 * 3600 - 1, 6 * 3600, 13 * 3600 - 1, 13 * 3600)
    ]
    night_df = prepare.filter_by_clock_window(
        make_df(spark, boundary_pings), 0, 8, "America/Mexico_City"
    )
    assert collect_sorted_rows(night_df) == boundary_pings[1:3]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        ("first_ping", {"09003": 3, "09002": 2, "15002": 1}),
        ("first_ping_underscore", {"09_003": 3, "09_002": 2, "15_002": 1}),
        ("first_ping_bare", {"003": 3, "002": 2, None: 1}),
        ("night_00_05", {"09002": 3}),
        ("night_00_08", {"09002": 2, "15002": 1}),
        ("hybrid", {"09002": 4, "09003": 1, "15002": 1}),
        ("hybrid_00_08", {"09002": 3, "15002": 2, "09003": 1}),
    ],
)
def test_counts_per_method(pings, method, expected):
    assert (
        dict(collect_sorted_rows(COUNT_METHODS[method].count(pings).drop("obs_date")))
        == expected
    )


def test_first_ping_at_exactly_8am_counts_as_late_activation(pings):
    assert collect_sorted_rows(
        counts.count_activations_by_day(counts.get_first_activations(pings))
    ) == [(DAY1, 4, 2)]


def test_municipality_keys_pad_municipality_code_but_not_state_code(spark):
    codes_df = make_df(
        spark, [("9", "2"), ("09", "0021")], "cve_ent string, cve_mun string"
    )
    key_cols = [
        MUNICIPALITY.code(),
        zones.UNDERSCORE_MUNICIPALITY.code(),
        zones.state_of_municipality(MUNICIPALITY.code()),
    ]
    assert collect_sorted_rows(codes_df, *key_cols) == [
        ("09002", "09_0021", "09"),
        ("9002", "9_2", "9"),
    ]
    raw_keys_df = make_df(spark, [("2004",), ("19039",), (X,)], "key string")
    assert collect_sorted_rows(
        raw_keys_df, zones.normalize_municipality_key(F.col("key"))
    ) == [("02004",), ("09002",), ("19039",)]


def test_compare_methods_uses_base_dates_and_zero_fills_missing_counts(spark):
    base_df = make_df(spark, [(DAY1, "9002", 1), (DAY1, "09002", 2)], COUNTS_SCHEMA)
    other_df = make_df(spark, [(DAY1, "15002", 5), (DAY2, "09002", 7)], COUNTS_SCHEMA)
    comparison_df = counts.compare_methods({"base": base_df, "other": other_df}, "base")
    assert collect_sorted_rows(comparison_df) == [
        (DAY1, "09002", 3, 0),
        (DAY1, "15002", 0, 5),
    ]


def test_edges_and_node_metrics(pings):
    edges_df = travel.od_matrix(moves(pings, TRACT))
    assert collect_sorted_rows(edges_df.drop("obs_date")) == [
        (X, Y, 2),
        (X, Z, 1),
        (Y, X, 4),
    ]
    assert collect_sorted_rows(travel.node_metrics(edges_df).drop("obs_date")) == [
        (X, 1, 2, 4, 3),
        (Y, 1, 1, 2, 4),
        (Z, 1, 0, 1, 0),
    ]


def test_bare_municipality_codes_miss_interstate_move(pings):
    edges_df = travel.od_matrix(moves(pings, BARE_MUNICIPALITY), by=())
    assert collect_sorted_rows(edges_df) == [("002", "003", 2), ("003", "002", 4)]


def test_moves_do_not_span_dates(spark):
    assert moves(
        make_df(spark, [make_ping("a", "23:59", X), make_ping("a", "00:01", Y, DAY2)]),
        TRACT,
    ).isEmpty()


def test_brief_tract_change_splits_stay(spark):
    rows = make_device_pings(
        "a",
        (0, X),
        (300, X),
        (300, X),
        (310, Y),
        (320, X),
        (619, X),
        (700, Z),
        (9000, Z),
    )
    start = midnight_epoch(DAY1)
    stays_df = stays(make_df(spark, rows), TRACT).drop("obs_date", "caid")
    assert collect_sorted_rows(stays_df) == [
        (start, start + 300, X, 3),
        (start + 700, start + 9000, Z, 2),
    ]


def test_visit_shares(spark, pings):
    network_df = visits.visit_network(
        pings, homes.home_panel(homes.infer_first_ping_homes(pings))
    )
    assert collect_sorted_rows(network_df) == collect_sorted_rows(
        visits.first_ping_visits(pings)
    )
    assert dict(
        collect_sorted_rows(visits.location_totals(network_df), "location", "norm")
    ) == {X: 9, Y: 6, Z: 3, None: 0}
    clusters_df = make_df(spark, [(X, "1"), (X, "1"), (Y, "1")], CLUSTERS_SCHEMA)
    shares_df = visits.share_by_home(
        visits.home_location_totals(network_df), clusters_df
    ).drop("year", "month")
    expected = [
        (Y, X, 6, "1", 6 / 9),
        (X, X, 2, "1", 2 / 9),
        (None, X, 1, None, 1 / 9),
        (Y, Y, 5, "1", 5 / 6),
        (None, Y, 1, None, 1 / 6),
        (X, Z, 2, "1", 2 / 3),
        (Z, Z, 1, None, 1 / 3),
        (None, None, 0, None, None),
    ]
    assert_same_rows(collect_sorted_rows(shares_df), expected)


@pytest.mark.parametrize(("merge", "expected"), [(False, [(3,), (4,)]), (True, [(7,)])])
def test_cluster_shares_sum_only_equal_totals_unless_merged(spark, merge, expected):
    rows = [("2020", "03", home, X, total) for home, total in ((X, 2), (Y, 2), (Z, 3))]
    totals_df = make_df(
        spark,
        rows,
        "year string, month string, home string, location string, numpings bigint",
    )
    clusters_df = make_df(spark, [(home, "1") for home in (X, Y, Z)], CLUSTERS_SCHEMA)
    assert (
        collect_sorted_rows(
            visits.share_by_cluster(totals_df, clusters_df, merge), "numpings"
        )
        == expected
    )


_BY_PINGS = [(X, X, X, 5), (Y, X, X, 3), (Y, Y, X, 2), (Y, Y, Y, 4)]


@pytest.mark.parametrize(
    ("changes", "expected"),
    [
        ({}, _BY_PINGS),
        ({"bins": 288}, [*_BY_PINGS, (X, X, Z, 1), (Y, X, Z, 1), (Y, Y, Z, 1)]),
        ({"count_devices": True}, [(X, X, X, 2), (Y, X, X, 2), (Y, Y, X, 2)]),
    ],
)
def test_contact_network(spark, changes, expected):
    homes_df = make_df(
        spark, [(DAY1, *home) for home in zip("pqrst", (X, X, Y, Y, Z))], HOMES_SCHEMA
    )
    rows = [
        *make_device_pings("t", (0, X)),
        *make_device_pings("p", (100, X), (150, X), (86250, Z)),
        *make_device_pings("q", (400, X), (2000, X)),
        *make_device_pings("r", (399, X), (86260, Z)),
        *make_device_pings("s", (1000, Y), (1010, Y), (2010, X)),
    ]
    rules = replace(contacts.BY_PINGS, min_residents=2, **changes)
    assert_same_rows(
        collect_sorted_rows(
            contacts.contact_network(make_df(spark, rows), homes_df, rules).drop(
                "obs_date"
            )
        ),
        expected,
    )


def test_eligible_home_tract_requires_fifty_devices(spark):
    rows = [
        (DAY1, f"{home}-{i}", home)
        for home, num_devices in ((X, 49), (Y, 50), (None, 60))
        for i in range(num_devices)
    ]
    assert collect_sorted_rows(
        contacts.filter_eligible_homes(make_df(spark, rows, HOMES_SCHEMA))
        .groupBy("cvegeo")
        .count()
    ) == [(Y, 50)]


def test_contact_weights_do_not_overflow_at_32_bits(spark):
    cells_df = make_df(
        spark,
        [(DAY1, 0, X, X, 100_000), (DAY1, 0, X, Y, 300_000)],
        "obs_date date, bin int, cvegeo string, home string, numdev bigint",
    )
    network_df = contacts.aggregate_daily_contacts(
        contacts.drop_singleton_cells(cells_df)
    )
    assert collect_sorted_rows(network_df, "count") == [
        (10**10,),
        (3 * 10**10,),
        (9 * 10**10,),
    ]
    assert collect_sorted_rows(
        contacts.find_hotspots(cells_df), "mixed_weight", "total_weight"
    ) == [(3 * 10**10, 13 * 10**10)]
