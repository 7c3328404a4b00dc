"""Test the models against simple baselines on held-out data and against synthetic ground truth."""

import collections
import statistics
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtrail.functions.clock import is_within_obs_date, utc_hour
from pingtrail.functions.zones import TRACT
from pingtrail.models import activity, forecast, gap_filling, gravity, home, next_zone
from pingtrail.operators.tracks import moves
from pingtrail.plans.models import fit_home_model
from pingtrail.queries import models as reports
from pingtrail.queries import sql_parts as sql
from pingtrail.sources.dataset import SCHEMAS, Dataset, Study
from tests.support import (
    DAY1,
    DAY2,
    DAY3,
    X,
    Y,
    Z,
    assert_same_rows,
    make_df,
    make_ping,
    collect_sorted_rows,
    make_device_pings,
)

MOVES_SQL = sql.moves(sql.UNDERSCORE_KEY_PINGS)


def make_survey_df(spark, *rows):
    responses = [
        (response_id, caid, datetime(2020, 3, day, tzinfo=timezone.utc), declared_mun)
        for response_id, (caid, day, declared_mun) in enumerate(rows)
    ]
    return make_df(spark, responses, SCHEMAS["home_survey"])


def test_home_model_matches_or_beats_most_frequent_municipality_baseline(
    spark, data_dir, duck, tmp_path
):
    dataset = Dataset(spark, data_dir)
    homes_df = fit_home_model(
        spark, dataset.location(), dataset.path("home_survey"), str(tmp_path)
    )
    ping_counts_sql = (
        f"SELECT caid, place, count(*) AS n FROM {sql.MUNICIPALITY_PINGS} GROUP BY ALL"
    )
    ranked_places = dict(
        duck.sql(
            f"SELECT caid, list(place ORDER BY n DESC, place) FROM ({ping_counts_sql}) GROUP BY 1"
        ).fetchall()
    )
    held_out = duck.sql(
        """
        SELECT caid, last(declared_mun ORDER BY answered_at, response_id) FROM home_survey
        WHERE declared_mun IS NOT NULL GROUP BY 1 HAVING max(answered_at) >= TIMESTAMPTZ '2020-03-27 00:00:00+00'"""
    )
    ground_truth = {
        caid: declared_mun
        for caid, declared_mun in held_out.fetchall()
        if caid in ranked_places
    }

    rows = collect_sorted_rows(homes_df)
    assert [caid for caid, *_ in rows] == sorted(ranked_places)
    assert all(
        predicted in ranked_places[caid] and 0 <= confidence <= 1
        for caid, predicted, confidence in rows
    )
    accuracy = statistics.mean(
        predicted == ground_truth[caid]
        for caid, predicted, _ in rows
        if caid in ground_truth
    )
    reported_metrics = (
        (tmp_path / "accuracy.csv").read_text().splitlines()[1].split(",")
    )
    assert list(map(float, reported_metrics)) == [
        len(ground_truth),
        pytest.approx(accuracy),
    ]
    assert any(predicted != ranked_places[caid][0] for caid, predicted, _ in rows)
    assert accuracy >= statistics.mean(
        ranked_places[caid][0] == ground_truth[caid] for caid in ground_truth
    )


def test_home_model_learns_nighttime_signal_without_leaking_held_out_labels(spark):
    device_ids = [str(i) for i in range(20)]
    trajectory = [
        ("02:00", X),
        ("10:00", Y),
        ("11:00", Y),
        ("12:00", Y),
        ("13:00", None),
    ]
    pings_df = make_df(
        spark,
        [
            row
            for caid in device_ids
            for row in make_device_pings(caid, *trajectory, day=DAY2)
        ],
    )
    training_rows = [
        *((caid, 20, "09002") for caid in device_ids[:5]),
        (None, 20, "09003"),
        ("0", 21, None),
    ]
    held_out_rows = [(caid, 27, "09003") for caid in device_ids[5:]]

    fitted = home.predict_homes(
        pings_df,
        make_survey_df(spark, *training_rows, *held_out_rows),
        date(2020, 3, 27),
    )
    assert collect_sorted_rows(fitted.homes.select("predicted_mun").distinct()) == [
        ("09002",)
    ]
    assert (fitted.held_out_devices, fitted.held_out_accuracy) == (15, 0.0)
    untrained = home.predict_homes(
        pings_df, make_survey_df(spark, *held_out_rows), date(2020, 3, 27)
    )
    assert collect_sorted_rows(untrained.homes.select("predicted_mun").distinct()) == [
        ("09003",)
    ]


def test_activity_cluster_inertia_does_not_exceed_daytime_quartile_baseline(
    spark, data_dir, duck
):
    device_hours_sql = f"""
        SELECT DISTINCT cvegeo, caid, obs_date, {sql.SECOND_OF_DAY} // 3600 AS h
        FROM {sql.TRACT_PINGS} WHERE {sql.before_hour(24)}"""
    hours_by_tract = dict(
        duck.sql(
            f"SELECT cvegeo, list(h) FROM ({device_hours_sql}) GROUP BY 1 HAVING count(*) >= 30"
        ).fetchall()
    )
    tracts, presence_counts, labels, distances = zip(
        *collect_sorted_rows(reports.tract_activity_types(spark, data_dir))
    )
    assert dict(zip(tracts, presence_counts)) == {
        tract: len(hours) for tract, hours in hours_by_tract.items()
    }

    profiles = np.array(
        [
            np.bincount(hours_by_tract[tract], minlength=24)
            / len(hours_by_tract[tract])
            for tract in tracts
        ]
    )
    centroids = np.array(
        [profiles[np.array(labels) == label].mean(axis=0) for label in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(tracts)), labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert np.all(np.diff(centroids[:, 9:17].sum(axis=1)) >= 0)
    quartiles = np.array_split(
        profiles[np.argsort(profiles[:, 9:17].sum(axis=1), kind="stable")], 4
    )
    assert np.square(distances).sum() <= sum(
        np.square(group - group.mean(axis=0)).sum() for group in quartiles
    )


@pytest.mark.parametrize("tracts", [{}, {X: "02:00"}, {X: "02:00", Y: "12:00"}])
def test_activity_clustering_handles_fewer_tracts_than_clusters(spark, tracts):
    rows = [
        make_ping(str(i), ping_time, tract)
        for tract, ping_time in tracts.items()
        for i in range(30)
    ]
    clusters_df = activity.cluster_activity_profiles(
        activity.build_hourly_profiles(
            make_df(spark, [*rows, *rows, make_ping("a", 0, Z)])
        )
    )
    assert collect_sorted_rows(clusters_df) == [
        (tract, 30, label, 0.0) for label, tract in enumerate(tracts)
    ]


def test_gravity_model_matches_least_squares_fit(spark, data_dir, duck):
    flows = duck.sql(
        f"""
        SELECT origen, destino, count(DISTINCT caid), sqrt((a.x_km - b.x_km) ^ 2 + (a.y_km - b.y_km) ^ 2) AS km,
               a.population, b.population
        FROM {sql.moves(sql.MUNICIPALITY_PINGS)}
        JOIN municipalities a ON origen = a.cve_mun_full JOIN municipalities b ON destino = b.cve_mun_full
        WHERE a.population > 0 AND b.population > 0 AND km > 0 GROUP BY ALL"""
    ).fetchall()
    log_values = np.log([flow[2:] for flow in flows])
    design_matrix = np.column_stack([np.ones(len(flows)), log_values[:, 1:]])
    fitted = np.exp(design_matrix @ np.linalg.lstsq(design_matrix, log_values[:, 0])[0])
    expected = [(*flow[:4], value) for flow, value in zip(flows, fitted.tolist())]
    assert_same_rows(
        collect_sorted_rows(reports.gravity_model(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    ("stops", "expected"), [((X, Z), []), ((X, Y, Z), [(X, Y, 1, 5.0, 1.0)])]
)
def test_gravity_model_handles_too_few_od_pairs(spark, stops, expected):
    municipalities = [
        (X, "x", 10, 0.0, 0.0),
        (Y, "y", 20, 3.0, 4.0),
        (Z, "z", 0, 9.0, 9.0),
    ]
    moves_df = moves(make_df(spark, make_device_pings("a", *enumerate(stops))), TRACT)
    fitted_df = gravity.fit_gravity_model(
        moves_df, make_df(spark, municipalities, SCHEMAS["municipalities"])
    )
    assert_same_rows(collect_sorted_rows(fitted_df), expected)


def test_next_zone_hit_rate_is_within_tolerance_of_most_frequent_destination_baseline(
    spark, data_dir, duck
):
    train_counts = collections.defaultdict(collections.Counter)
    held_out_destinations = collections.defaultdict(set)
    for day, caid, origen, destino in duck.sql(
        f"SELECT obs_date, caid, origen, destino FROM {MOVES_SQL}"
    ).fetchall():
        if day < Study.held_out_pings:
            train_counts[caid, origen][destino] += 1
            train_counts[origen][destino] += 1
        else:
            held_out_destinations[caid, origen].add(destino)
    eval_keys = [key for key in held_out_destinations if key[1] in train_counts]
    baseline_counts = {
        key: train_counts.get(key) or train_counts[key[1]] for key in eval_keys
    }
    baseline_hits = sum(
        max(sorted(baseline_counts[key]), key=baseline_counts[key].get)
        in held_out_destinations[key]
        for key in eval_keys
    )

    rows = collect_sorted_rows(reports.next_zone_model(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(eval_keys)
    assert all(
        predicted != origen and 0 < probability <= 1
        for _, origen, predicted, probability in rows
    )
    hits = sum(
        predicted in held_out_destinations[caid, origen]
        for caid, origen, predicted, _ in rows
    )
    assert hits >= baseline_hits - 0.01 * len(eval_keys)


def test_next_zone_falls_back_from_device_to_population_history_without_leakage(spark):
    population_pings = [
        row for caid in "abc" for row in make_device_pings(caid, (0, X), (9, Y))
    ]
    device_pings = make_device_pings("own", (0, X), (1, Z), (2, None), (3, X), (4, Z))
    held_out_pings = [
        row
        for caid in ("own", "new")
        for row in make_device_pings(caid, (0, X), (9, "elsewhere"), (10, X), day=DAY2)
    ]
    predictions_df = next_zone.predict_next_zone(
        moves(make_df(spark, population_pings + device_pings + held_out_pings), TRACT),
        DAY2,
    )
    assert collect_sorted_rows(predictions_df.drop("probability")) == [
        ("new", X, Y),
        ("own", X, Z),
    ]


def test_outflow_forecast_error_is_within_tolerance_of_prior_week_median_baseline(
    spark, data_dir, duck
):
    outflow = dict(
        duck.sql(
            f"SELECT (obs_date, origen), count(DISTINCT caid) FROM {MOVES_SQL} GROUP BY 1"
        ).fetchall()
    )
    days = [Study.held_out_pings + timedelta(days=offset) for offset in range(-7, 5)]
    zones = {zone for day, zone in outflow if day < Study.held_out_pings}
    baseline = {
        zone: statistics.median(outflow.get((day, zone), 0) for day in days[:7])
        for zone in zones
    }

    rows = collect_sorted_rows(reports.outflow_forecast(spark, data_dir))
    actuals = [
        (day, zone, outflow.get((day, zone), 0)) for day in days[7:] for zone in zones
    ]
    assert [row[:3] for row in rows] == sorted(actuals)
    assert all(0 <= row[3] < np.inf for row in rows)
    total_abs_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert total_abs_error <= 1.1 * sum(
        abs(actual - baseline[zone]) for _, zone, actual, _ in rows
    )


def test_forecast_learns_weekend_effect_and_ignores_outages_and_held_out_data(spark):
    friday = date(2020, 4, 3)
    training_dates = [friday - timedelta(days=lag) for lag in range(2, 8)]
    rows = [(day, X, 20 if day.weekday() >= 5 else 100) for day in training_dates]
    rows += [(friday - timedelta(days=1), X, 1), (friday, X, 5000), (friday, Y, 7)]
    forecast_df = forecast.forecast_outflow(
        make_df(spark, rows, "obs_date date, zone string, leavers bigint"), friday, 2
    )
    assert_same_rows(
        collect_sorted_rows(forecast_df),
        [(friday, X, 5000, 100.0), (friday + timedelta(days=1), X, 0, 20.0)],
    )


def test_gap_filling_beats_forward_fill_on_masked_hours(spark, data_dir):
    pings_df = (
        Dataset(spark, data_dir)
        .pings()
        .filter(is_within_obs_date())
        .dropna()
        .withColumn("utc_hour", utc_hour())
    )
    key_cols = ["caid", "obs_date", "utc_hour"]
    is_masked = F.pmod(F.hash(*key_cols), F.lit(10)) == 0
    ground_truth = {
        row[:3]: row[3]
        for row in pings_df.filter(is_masked)
        .groupBy(*key_cols)
        .agg(F.collect_set("cvegeo"))
        .collect()
    }

    filled_df = gap_filling.fill_gaps(pings_df.filter(~is_masked))
    hits = []
    baseline_hits = []
    confidences = []
    last_observed = {}
    for *key, tract, basis, confidence in collect_sorted_rows(
        filled_df, *key_cols, "cvegeo", "basis", "confidence"
    ):
        if basis == "observed":
            last_observed[key[0]] = tract
        elif tuple(key) in ground_truth:
            hits.append(tract in ground_truth[tuple(key)])
            baseline_hits.append(
                last_observed.get(key[0], tract) in ground_truth[tuple(key)]
            )
            confidences.append(confidence)
    assert statistics.mean(hits) > statistics.mean(baseline_hits)
    assert statistics.mean(confidences) == pytest.approx(statistics.mean(hits), abs=0.1)


def test_gap_filling_keeps_observed_hours_and_fills_whole_days(spark):
    rows = [
        *make_device_pings(
            "a",
            ("08:10", X),
            ("08:20", X),
            ("08:30", Y),
            ("12:00", X),
            ("13:00", None),
            (-5, Z),
        ),
        make_ping("a", 0, None, DAY3),
        make_ping(None, 0, Z),
    ]
    filled_df = gap_filling.fill_gaps(make_df(spark, rows))
    assert collect_sorted_rows(filled_df, "obs_date", "caid", "utc_hour", "cvegeo") == [
        (DAY1, "a", hour, X) for hour in range(24)
    ]
    assert collect_sorted_rows(
        filled_df.filter("basis = 'observed'"), "utc_hour", "confidence"
    ) == [(8, 1.0), (12, 1.0)]
