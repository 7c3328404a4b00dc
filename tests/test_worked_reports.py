"""Tests for the reports on small inputs with hand-computed results, covering ties, thresholds and nulls."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from pingtrail.queries.catalog import REPORTS
from pingtrail.sources.dataset import SCHEMAS
from pingtrail.sources.pings import PING_SCHEMA
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    DAY4,
    X,
    Y,
    Z,
    make_arrow_table,
    assert_same_rows,
    make_ping,
    collect_sorted_rows,
    make_device_pings,
)

# Municipality keys for tracts X, Y and Z, in full and underscore formats. DAY1 is a Sunday.
MX, MY, MZ = "09002", "09003", "15002"
UX, UY, UZ = "09_002", "09_003", "15_002"
APRIL1 = date(2020, 4, 1)
APRIL2 = date(2020, 4, 2)
# MX and MY are 50 km apart; MZ has zero population and no known centroid.
MUNICIPALITIES = [
    (MX, "Equis", 1000, 0.0, 0.0),
    (MY, "Ye", 500, 30.0, 40.0),
    (MZ, "Zeta", 0, None, 7.0),
]


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that writes the input tables, runs a report and asserts it returns the expected rows."""

    def assert_report_rows(report_name, pings, expected, **tables):
        for table, rows in {
            "pings": pings,
            "municipalities": MUNICIPALITIES,
            **tables,
        }.items():
            pq.write_table(
                make_arrow_table(rows, SCHEMAS.get(table, PING_SCHEMA)),
                tmp_path / f"{table}.parquet",
            )
        assert_same_rows(
            collect_sorted_rows(REPORTS[report_name](spark, str(tmp_path))), expected
        )

    return assert_report_rows


def make_route_pings(device_ids, *tracts, day=DAY1):
    """Build pings for each device visiting ``tracts`` in order, one per minute starting at noon."""
    return [
        make_ping(str(caid), 43_200 + 60 * step, tract, day)
        for caid in device_ids
        for step, tract in enumerate(tracts)
    ]


def test_public_release_requires_ten_devices_for_individual_and_pooled_flows(expect):
    pings = make_route_pings(range(10), X, Y) + make_route_pings(range(10, 19), X, Z)
    # Two five-device flows share one device, giving nine distinct devices. One more on DAY3 meets the threshold.
    for day in (DAY2, DAY3):
        pings += (
            make_route_pings("abcd", X, Y, day=day)
            + make_route_pings("efgh", X, Z, day=day)
            + make_route_pings("i", X, Y, X, Z, day=day)
        )
    pings += make_route_pings("j", X, Z, day=DAY3)
    expect(
        "od_public_release", pings, [(DAY1, UX, UY, 10, 10), (DAY3, UX, None, 11, 10)]
    )


def test_lookup_audit_counts_duplicates_and_reports_malformed_codes_separately(expect):
    allowlist = [
        (X, "a", None),
        (X, "a", 'say "so",\nplease'),
        (f" {X}", "b", None),
        (None, "c", None),
    ]
    clusters = [
        (X, "1", None),
        (X, "1", None),
        (X, "2", None),
        (Y, None, None),
        (None, "3", None),
    ]
    expected = [
        (X, 2, 3, 2, 1),
        (f" {X}", 1, 0, 0, 0),
        (Y, 0, 1, 0, 0),
        (Z, 0, 0, 0, 2),
    ]
    pings = [
        make_ping(None, 0, X),
        make_ping("a", 0, Z),
        make_ping("a", 0, Z),
        make_ping("a", 0, None),
    ]
    expect(
        "lookup_audit",
        pings,
        expected,
        zone_allowlist=allowlist,
        zone_clusters=clusters,
    )


def test_key_missing_leading_zero_matches_catalog_only_after_normalization(expect):
    codes = [("09", "2"), ("9", "002"), ("9", "002"), ("99", "001"), ("09", None)]
    expected = [
        ("09", "2", MX, "09_2", MX, True, True, 1),
        ("9", "002", "9002", "9_002", MX, False, True, 2),
        ("99", "001", "99001", "99_001", "99001", False, False, 1),
    ]
    expect(
        "municipality_key_audit",
        [("a", 0, *code, None, DAY1) for code in codes],
        expected,
    )


def test_anomaly_is_strictly_below_half_or_above_twice_the_median(expect):
    days = [DAY1 + timedelta(days=offset) for offset in range(7)]
    device_counts = [4, 4, 9, 2, 8, 0, 9]
    pings = [
        row
        for day, count in zip(days, device_counts)
        for row in make_route_pings(range(count), X, Y, day=day)
    ]
    medians = [None, None, None, 4.0, 4.0, 4.0, 4.0]
    expect(
        "device_count_anomalies",
        pings,
        zip(
            days, ["09"] * 7, device_counts, medians, ["normal"] * 5 + ["drop", "surge"]
        ),
    )


def test_implausible_jumps_exclude_exactly_200_kmh_and_missing_centroids(expect):
    pings = make_device_pings("limit", (0, X), (900, Y)) + make_device_pings(
        "fast", (0, X), (5, Z), (899, Y), (9000, X)
    )
    expect("implausible_jumps", pings, [("fast", 2, 1, 50.0)])


def test_method_agreement_requires_home_from_both_methods(expect):
    pings = make_device_pings(
        "settled", ("01:00", X), ("01:00", X)
    ) + make_device_pings("late", ("05:00", Y), ("07:59", Y))
    pings += make_device_pings(
        "restless", ("00:10", Z), ("01:00", Y), ("02:00", Y), ("06:00", X), ("07:00", X)
    )
    pings += make_device_pings("daytime", ("07:59", X), ("08:00", X))
    expect("home_method_agreement", pings, [(DAY1, 4, 2, 3, 1, 2, 1)])


def test_usual_home_breaks_ties_by_code_and_is_null_only_if_no_home_is_known(expect):
    pings = [
        make_ping("a", 0, tract, day)
        for tract, day in ((Y, DAY1), (X, DAY2), (None, DAY3), (None, DAY4))
    ]
    pings += [make_ping("a", 0, None, APRIL1), make_ping("a", 1, Z, APRIL1)]
    expect(
        "monthly_usual_home",
        pings,
        [("2020-03", "a", X, 1, 4, 2), ("2020-04", "a", None, 0, 1, 0)],
    )


def test_relocation_requires_two_days_in_each_of_two_consecutive_months(expect):
    pings = [
        row for day in (DAY1, DAY2) for row in make_route_pings("abcde", X, day=day)
    ]
    for day in (APRIL1, APRIL2):
        pings += (
            make_route_pings("ab", X, day=day)
            + make_route_pings("c", Y, day=day)
            + make_route_pings("e", Y, day=day.replace(month=5))
        )
    expected = [("2020-04", MX, MX, 2, 2 / 3), ("2020-04", MX, MY, 1, 1 / 3)]
    expect(
        "home_relocation_flows", pings + make_route_pings("d", Z, day=APRIL1), expected
    )


def test_coverage_lists_exactly_the_catalog_municipalities(expect):
    pings = (
        make_route_pings("ab", X, Y)
        + make_route_pings("c", Z)
        + make_route_pings("d", "9900100010010")
    )
    expect(
        "panel_coverage",
        pings,
        [(DAY1, MX, 2, 2.0), (DAY1, MY, 0, 0.0), (DAY1, MZ, 1, None)],
    )


def test_cohort_retention_counts_devices_returning_with_unlocated_pings(expect):
    pings = (
        make_route_pings("ab", X, X)
        + make_route_pings("c", X, day=DAY2)
        + make_route_pings("ac", None, day=DAY3)
    )
    expected = [
        (DAY1, DAY1, 2, 2, 1.0),
        (DAY1, DAY3, 1, 2, 0.5),
        (DAY2, DAY2, 1, 1, 1.0),
        (DAY2, DAY3, 1, 1, 1.0),
    ]
    expect("panel_retention", pings, expected)


def test_outflow_ratio_uses_same_weekday_baseline_unless_zero_or_missing(expect):
    sunday = date(2020, 3, 22)
    monday = date(2020, 3, 23)
    pings = (
        make_route_pings("a", X, Y)
        + make_route_pings("b", X)
        + make_route_pings("a", X, Y, X, day=sunday)
        + make_route_pings("a", X, day=monday)
    )
    expected = [
        (DAY1, UX, 2, 1, 1.0),
        (DAY1, UY, 1, 0, None),
        (sunday, UX, 1, 1, 2.0),
        (sunday, UY, 1, 1, None),
    ]
    expect("outflow_vs_baseline", pings, [*expected, (monday, UX, 1, 0, None)])


def test_population_weight_denominator_includes_stationary_devices(expect):
    pings = (
        make_route_pings("a", X, Y, X, Y)
        + make_route_pings("bcd", X)
        + make_route_pings("e", Z, X, Y)
    )
    expected = [
        (DAY1, MX, MY, 3, 500.0),
        (DAY1, MY, MX, 1, 250.0),
        (DAY1, MZ, MX, 1, 0.0),
    ]
    expect("od_population_weighted", pings, expected)


def test_state_rollup_sums_moves_and_counts_distinct_devices(expect):
    by_pair = [
        (DAY1, "09", "09", 1, 1),
        (DAY1, "09", "15", 1, 1),
        (DAY2, "09", "15", 2, 2),
    ]
    by_origin = [(DAY1, "09", None, 2, 1), (DAY2, "09", None, 2, 2)]
    by_date = [(DAY1, None, None, 2, 1), (DAY2, None, None, 2, 2)]
    overall = [
        (None, "09", "09", 1, 1),
        (None, "09", "15", 3, 2),
        (None, None, None, 4, 2),
    ]
    pings = make_route_pings("a", X, Y, Z) + make_route_pings("ab", X, Z, day=DAY2)
    expect("od_state_rollup", pings, by_pair + by_origin + by_date + overall)


def test_top_five_destinations_break_ties_by_code_and_compute_shares_before_limit(
    expect,
):
    pings = [
        row
        for destination in "fedcba"
        for row in make_route_pings(destination, X, destination)
    ] + make_route_pings("gh", X, "f", day=DAY2)
    expected = [
        ("2020-03", X, rank, destination, 1, 0.125)
        for rank, destination in enumerate("abcd", 2)
    ]
    expect("od_top_destinations", pings, [("2020-03", X, 1, "f", 3, 0.375), *expected])


def test_network_summary_compares_against_previous_date_with_moves(expect):
    pings = (
        make_route_pings("a", X, Y, X, Y, Z)
        + make_route_pings("a", X, day=DAY2)
        + make_route_pings("a", Z, X, Y, day=DAY3)
    )
    expect(
        "od_network_summary",
        pings,
        [(DAY1, 3, 3, 4, 0.5, 2 / 3, None), (DAY3, 3, 2, 2, 1 / 3, 0.0, 0.25)],
    )


def test_hourly_od_uses_departure_hour_and_day_type_of_observation_date(expect):
    pings = make_device_pings(
        "a", ("08:00", X), ("08:10", Y), ("08:59", X), ("09:30", Y)
    ) + make_device_pings("a", (-1, X), (5, Y), day=DAY2)
    expected = [
        ("weekend", 8, X, Y, 2, 1),
        ("weekend", 8, Y, X, 1, 1),
        ("weekday", 23, X, Y, 1, 1),
    ]
    expect("od_tract_hourly", pings, expected)


def test_frequent_routes_require_five_devices_and_do_not_span_dates(expect):
    pings = (
        make_route_pings("abcd", X, X, Y, None, X, Z)
        + make_route_pings("e", X, Y, X, Y, X)
        + make_route_pings("e", Z, day=DAY2)
    )
    expect("frequent_routes", pings, [(X, Y, X, 5, 6)])


def test_heavy_corridor_share_threshold_is_inclusive(expect):
    pings = (
        make_route_pings(range(2996), X, Y)
        + make_route_pings("abc", Y, Z, Z)
        + make_route_pings("d", Z, X)
    )
    expect("approx_heavy_corridors", pings, [(X, Y, 2996), (Y, Z, 3)])


def test_catchment_includes_null_homes_in_totals_but_not_entropy(expect):
    pings = (
        make_route_pings("a", X, X, X)
        + make_route_pings("b", Y, X)
        + make_route_pings("c", None, X, Z)
    )
    entropy = -(0.75 * math.log(0.75) + 0.25 * math.log(0.25))
    expected = [
        (X, 5, 3, 2, 0.25, entropy),
        (Y, 1, 1, 1, 0.0, 0.0),
        (Z, 1, 1, 0, None, None),
    ]
    expect("location_catchment", pings, [("2020-03", *row) for row in expected])


def test_top_five_similar_homes_are_ranked_by_shared_places_then_code(expect):
    pings = [
        row for home in "abcdefg" for row in make_route_pings(home, home, X)
    ] + make_route_pings("g", "g", "f", day=DAY2)
    top_matches = {
        "a": "bcdef",
        "b": "acdef",
        "c": "abdef",
        "d": "abcef",
        "e": "abcdf",
        "f": "gabcd",
        "g": "fabcd",
    }
    pair_metrics = {
        "fg": (2, 2 / 3),
        "gf": (2, 2 / 3),
        **{f"g{other_home}": (1, 1 / 4) for other_home in "abcd"},
    }
    expected = [
        (home, rank, other_home, *pair_metrics.get(home + other_home, (1, 1 / 3)))
        for home, ranked_homes in top_matches.items()
        for rank, other_home in enumerate(ranked_homes, 1)
    ]
    expect(
        "home_shared_places",
        pings + make_route_pings("h", "alone") + make_route_pings("i", None, X),
        expected,
    )


def test_mixing_uses_lexicographic_min_label_and_requires_fifty_devices_per_home(
    expect,
):
    device_counts = {X: 50, Y: 50, Z: 49, "unlabelled": 50}
    pings = [
        make_ping(f"{home}-{i}", 300 * i, home)
        for home, num_devices in device_counts.items()
        for i in range(num_devices)
    ]
    pings += [
        make_ping(f"{home}-0", "12:00", "square") for home in (X, X, Y, Z, "unlabelled")
    ]
    clusters = [
        (X, "9", None),
        (X, "10", None),
        (X, None, None),
        (Y, "2", None),
        (Z, "3", None),
    ]
    expected = [
        (DAY1, "10", "10", 4, 4 / 7),
        (DAY1, "2", "10", 2, 2 / 7),
        (DAY1, "2", "2", 1, 1 / 7),
    ]
    expect("cluster_contact_mixing", pings, expected, zone_clusters=clusters)


def test_stay_at_home_requires_two_distinct_timestamps_and_single_tract(expect):
    pings = make_route_pings("a", X, None, X) + make_route_pings(
        "b", X, f"{MX}00010099", X
    )
    pings += make_device_pings("c", (5, X), (5, Y)) + make_route_pings("d", Y, None)
    expect("stay_at_home_index", pings, [(DAY1, MX, 2, 1, 0.5)])


def test_commuting_counts_dates_not_pings_and_ignores_weekends(expect):
    pings = make_device_pings(
        "a",
        ("01:00", Z),
        ("02:00", Z),
        ("03:00", Z),
        ("04:59", Y),
        ("09:00", Z),
        ("16:59", Y),
        day=DAY2,
    )
    pings += make_device_pings(
        "a", ("00:00", Y), ("17:00", Z), day=DAY3
    ) + make_device_pings("b", ("01:00", Y), ("10:00", X), day=DAY2)
    pings += make_device_pings(
        "sunday", ("01:00", X), ("10:00", Y)
    ) + make_device_pings("no night", ("05:00", X), ("10:00", Y), day=DAY2)
    expect("commuting_matrix", pings, [(Y, Y, 1, 0.5), (Y, X, 1, 0.5)])


def test_ping_before_observation_date_sets_home_but_is_excluded_from_presence(expect):
    pings = make_device_pings(
        "a", (-60, Y), ("00:10", X), ("00:20", X), ("00:30", Y)
    ) + make_device_pings("b", ("00:59", X), (86_400, Z))
    expect("hourly_presence", pings, [(DAY1, 0, MX, 1, 1), (DAY1, 0, MY, 1, 0)])


def test_travel_range_counts_duplicates_and_skips_missing_centroids(expect):
    pings = [
        *make_route_pings("a", X, Y, Z),
        *make_route_pings("a", X) * 3,
        *make_route_pings("b", Y, Y),
        *make_route_pings("c", Z),
    ]
    entropy = -(0.8 * math.log(0.8) + 0.2 * math.log(0.2))
    expect(
        "device_travel_range",
        pings,
        [("2020-03", "a", 5, 2, entropy, 20.0), ("2020-03", "b", 2, 1, 0.0, 0.0)],
    )


def test_exposure_counts_other_devices_once_per_cell(expect):
    pings = (
        make_device_pings("a", (0, X), (1, X), (300, X))
        + make_device_pings("b", (299, X), (599, X))
        + [make_ping("c", 5, X), make_ping("d", 0, Y)]
    )
    expected = [
        (DAY1, "a", 2, 3, 2),
        (DAY1, "b", 2, 3, 2),
        (DAY1, "c", 1, 2, 2),
        (DAY1, "d", 1, 0, 0),
    ]
    expect("device_exposure", pings, expected)


def test_regions_weight_edges_by_distinct_devices_and_break_ties_by_smallest_code(
    expect,
):
    pings = (
        make_route_pings("12", "a", "b")
        + make_route_pings("3", "b", "c")
        + make_route_pings("4", "c", "d", "c", "d")
        + make_route_pings("56", "e", "d")
    )
    expect(
        "functional_regions",
        pings,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 2), ("e", "d", 2)],
    )


def test_triangles_ignore_direction_and_dates(expect):
    pings = make_route_pings("1", "a", "b", "c", "b") + make_route_pings(
        "1", "a", "c", "d", day=DAY2
    )
    expected = [
        ("a", 2, 1, 1.0),
        ("b", 2, 1, 1.0),
        ("c", 3, 1, 1 / 3),
        ("d", 1, 0, 0.0),
    ]
    expect("tract_clustering_coefficient", pings, expected)


def test_reidentification_risk_matches_exact_location_sets_in_any_order(expect):
    pings = (
        make_route_pings("a", Y, X)
        + make_route_pings("b", Y, Y, X)
        + make_route_pings("c", Z, Y, X, None)
    )
    pings += make_route_pings("d", X, Y, Z, "w") + make_route_pings("e", X)
    expected_march = [("a", 2, 4, 4, 2, 2), ("b", 2, 1, 4, 2, 2), ("c", 3, 4, 4, 2, 1)]
    expected_march += [("d", 4, 4, 4, 2, 1), ("e", 1, 4, 1, 1, 1)]
    expected_april = [("2020-04", "e", 1, 1, 1, 1, 1)]
    expect(
        "reidentification_risk",
        pings + make_route_pings("e", X, day=APRIL1),
        [("2020-03", *row) for row in expected_march] + expected_april,
    )
