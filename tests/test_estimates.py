"""Test sketch estimates and samples against exact results."""

import pytest

from pingtrail.operators import prepare, sketches
from pingtrail.operators.overlap import find_minhash_candidates, compute_visitor_overlap
from pingtrail.queries import intake, travel, visits
from pingtrail.queries import sql_parts as sql
from tests.support import DAY1, DAY2, X, Y, Z, make_df, make_ping, collect_sorted_rows


def test_unique_visitor_estimates_are_close_to_exact_counts(spark, data_dir, duck):
    periods_sql = f"SELECT cvegeo, caid, unnest([obs_date::VARCHAR, {sql.MONTH}, 'all']) AS period FROM {sql.TRACT_PINGS}"
    exact_counts = duck.sql(
        f"SELECT cvegeo, period, count(DISTINCT caid) FROM ({periods_sql}) GROUP BY ALL"
    ).fetchall()
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(visits.approx_unique_visitors(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05
    )


def test_sketch_has_bounded_size_and_ignores_duplicates(spark):
    rows = [
        make_ping(str(device_id), 0, X, day)
        for day in (DAY1, DAY1, DAY2)
        for device_id in range(30_000)
    ]
    sketches_df = sketches.daily_visitor_sketches(
        make_df(spark, [*rows, make_ping("", 0, Y)])
    )
    assert all(len(row.sketch) <= 17_000 for row in sketches_df.collect())
    estimates = dict(
        collect_sorted_rows(
            sketches.unique_visitors(sketches_df).filter("period = 'all'"),
            "cvegeo",
            "devices",
        )
    )
    assert estimates == pytest.approx({X: 30_000, Y: 1}, rel=0.03)


def test_travel_time_quantiles_are_within_rank_error_bound(spark, data_dir, duck):
    moves_sql = sql.moves(sql.UNDERSCORE_KEY_PINGS)
    durations_sql = f"SELECT (origen, destino), list_sort(list(arrived_ts - left_ts)) FROM {moves_sql} GROUP BY 1"
    durations = dict(duck.sql(durations_sql).fetchall())
    rows = collect_sorted_rows(travel.approx_travel_time_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        pair: len(values) for pair, values in durations.items()
    }
    for origin, destination, count, *quantiles in rows:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = [
                rank
                for rank, seconds in enumerate(durations[origin, destination], 1)
                if seconds == value
            ]
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_visitor_overlap_has_high_recall_and_approximates_exact_jaccard(
    spark, data_dir, duck
):
    exact_result = duck.sql(
        f"""
        WITH visitors AS (
            SELECT *, count(*) OVER (PARTITION BY cvegeo) AS size
            FROM (SELECT DISTINCT cvegeo, caid FROM {sql.TRACT_PINGS}) QUALIFY size >= 20
        )
        SELECT (a.cvegeo, b.cvegeo), count(*) / (any_value(a.size + b.size) - count(*))
        FROM visitors a JOIN visitors b ON a.caid = b.caid AND a.cvegeo < b.cvegeo GROUP BY 1"""
    )
    exact_jaccard = dict(exact_result.fetchall())
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(visits.approx_visitor_overlap(spark, data_dir))
    }
    similar_pairs = {pair for pair, value in exact_jaccard.items() if value >= 0.3}
    assert similar_pairs and len(similar_pairs & set(estimates)) >= 0.95 * len(
        similar_pairs
    )
    assert estimates == pytest.approx(
        {pair: exact_jaccard[pair] for pair in estimates}, abs=0.05
    )


def test_visitor_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    visitors = {X: range(20_000), Y: range(10_000, 30_000), Z: range(29_000, 50_000)}
    visitors |= {"too small": range(19), "its twin": range(19)}
    rows = [
        make_ping(str(device_id), 0, tract)
        for tract, device_ids in visitors.items()
        for device_id in device_ids
    ]
    assert collect_sorted_rows(compute_visitor_overlap(make_df(spark, rows))) == [
        (X, Y, pytest.approx(1 / 3, abs=0.03))
    ]


def test_devices_common_to_all_zones_do_not_inflate_minhash_candidates(spark):
    visitors_df = spark.range(4000 * 20).selectExpr(
        "string(id div 20) AS zone", "if(id % 20 < 2, id % 20, id) AS device"
    )
    assert find_minhash_candidates(visitors_df, 0.2).count() < 40


def test_minhash_has_high_recall_for_small_tracts_at_threshold(spark):
    visitors_df = spark.range(1000 * 26).selectExpr(
        "string(id div 26) AS zone",
        "if(id % 26 < 12, id - id % 52 + id % 26, id) AS device",
    )
    assert 0.95 * 500 <= find_minhash_candidates(visitors_df, 0.2).count() <= 500


def test_sample_keeps_ten_percent_of_devices_with_full_history(spark, data_dir, duck):
    devices = duck.sql(
        f"SELECT caid, count(*), count(DISTINCT obs_date) FROM {sql.VALID_PINGS} GROUP BY 1"
    ).fetchall()
    sampled_devices = collect_sorted_rows(intake.device_panel_sample(spark, data_dir))
    assert set(sampled_devices) <= set(devices)
    assert abs(len(sampled_devices) - len(devices) / 10) <= len(devices) ** 0.5


def test_device_sampling_is_stable_as_data_grows(spark):
    def get_sampled_ids(rows):
        return {
            caid
            for (caid,) in collect_sorted_rows(
                prepare.sample_devices(make_df(spark, rows)), "caid"
            )
        }

    ids_before = get_sampled_ids([make_ping(str(i), 0, X) for i in range(300)])
    ids_after = get_sampled_ids(
        [make_ping(str(i), i, Y, DAY2) for i in reversed(range(900))]
    )
    assert ids_before and ids_before == {caid for caid in ids_after if int(caid) < 300}
