"""Test invariants between results that must hold for any input."""

import functools

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.operators import contacts, counts, travel, visits
from pingtrail.plans.counts import COUNT_METHODS
from pingtrail.plans.travel import daily_edges
from pingtrail.sources.dataset import Dataset
from tests.support import DAY1, DAY2, collect_sorted_rows


@pytest.fixture(scope="module")
def pings(spark, data_dir):
    return Dataset(spark, data_dir).pings()


def device_contacts(pings):
    return contacts.aggregate_daily_contacts(
        contacts.build_first_ping_cells(pings, contacts.BY_DEVICES)
    )


def test_device_totals_are_consistent_across_count_methods(pings):
    first_ping, hybrid, short_night, long_night = (
        dict(
            collect_sorted_rows(
                COUNT_METHODS[method]
                .count(pings)
                .groupBy("obs_date")
                .sum("num_dispositivos")
            )
        )
        for method in ("first_ping", "hybrid", "night_00_05", "night_00_08")
    )
    assert first_ping == hybrid
    for day, early_count, late_count in collect_sorted_rows(
        counts.count_activations_by_day(counts.get_first_activations(pings))
    ):
        assert early_count + late_count == hybrid[day]
        assert short_night[day] <= long_night[day] <= early_count


def test_total_inflow_equals_total_outflow(pings):
    totals_df = travel.node_metrics(daily_edges(pings)).groupBy("obs_date").sum()
    for _, in_degree, out_degree, in_strength, out_strength in collect_sorted_rows(
        totals_df
    ):
        assert (in_degree, in_strength) == (out_degree, out_strength)


def test_location_shares_sum_to_one_over_distinct_homes(spark, data_dir, pings):
    totals_df = visits.home_location_totals(visits.first_ping_visits(pings))
    shares_df = (
        visits.share_by_home(totals_df, Dataset(spark, data_dir).table("zone_clusters"))
        .drop("cluster")
        .distinct()
    )
    share_sums_df = (
        shares_df.dropna(subset="location")
        .groupBy("year", "month", "location")
        .sum("norm_numpings")
    )
    assert all(
        row[-1] == pytest.approx(1) for row in collect_sorted_rows(share_sums_df)
    )


@pytest.mark.parametrize(
    "daily", [COUNT_METHODS["hybrid"].count, daily_edges, device_contacts]
)
def test_multi_day_run_equals_union_of_single_day_runs(pings, daily):
    single_day_dfs = [
        daily(pings.filter(F.col("obs_date") == day)) for day in (DAY1, DAY2)
    ]
    multi_day_df = daily(pings.filter(F.col("obs_date").between(DAY1, DAY2)))
    assert collect_sorted_rows(multi_day_df) == collect_sorted_rows(
        functools.reduce(DataFrame.union, single_day_dfs)
    )


@pytest.mark.parametrize(
    "daily", [COUNT_METHODS["first_ping"].count, daily_edges, device_contacts]
)
def test_results_are_invariant_to_duplicates_and_row_order(pings, daily):
    reordered_df = (
        pings.union(pings)
        .repartition(3, "utc_timestamp")
        .sortWithinPartitions(F.desc("cvegeo"))
    )
    assert collect_sorted_rows(daily(reordered_df)) == collect_sorted_rows(daily(pings))
