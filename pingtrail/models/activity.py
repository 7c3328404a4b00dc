"""Clustering of tracts into activity types by their hourly device presence."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.clock import is_within_obs_date, utc_hour
from pingtrail.functions.zones import TRACT
from pingtrail.operators.behaviour import WORKING_HOURS
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings
from pingtrail.sources.scratch import materialize

HOURS = range(24)
# K-means has converged when at most this fraction of tracts would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
# Differences in distance below this are rounding error.
_EPSILON = 1e-12


def build_hourly_profiles(pings: DataFrame, min_presences: int = 30) -> DataFrame:
    """Return each tract's ``presences`` (distinct device, date and hour) and their share per hour (``profile``)."""
    presences = (
        get_located_pings(pings, TRACT)
        .filter(is_within_obs_date())
        .select(*DEVICE_DAY, "zone", utc_hour().alias("hour"))
    )
    by_tract = presences.distinct().groupBy(F.col("zone").alias("cvegeo"))
    shares = [F.count_if(F.col("hour") == hour) / F.count("*") for hour in HOURS]
    profiles = by_tract.agg(
        F.count("*").alias("presences"), F.array(*shares).alias("profile")
    )
    return profiles.filter(F.col("presences") >= min_presences)


def _daytime_quantile(profiles: DataFrame, num_buckets: int) -> Column:
    """Assign each tract to a quantile bucket by its share of presences during working hours."""
    tie_break = F.hash("cvegeo") * 1e-20
    daytime_share = sum(
        (F.col("profile")[hour] for hour in range(*WORKING_HOURS)), tie_break
    )
    splits = profiles.agg(
        F.percentile_approx(
            daytime_share, [i / num_buckets for i in range(1, num_buckets)]
        )
    ).first()[0]
    return sum(
        ((daytime_share > split).cast("int") for split in splits or []), F.lit(0)
    )


def _distances(centroids: list[list[float]]) -> Column:
    """Return the Euclidean distance from a tract's profile to each centroid."""

    def distance_to(centroid: Column) -> Column:
        squared_diffs = F.zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"), distance_to
    )


def cluster_activity_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster profiles with k-means, returning ``cvegeo, presences, activity_type, distance`` (to the centroid).

    Clusters are numbered by their working-hours share, so 0 is the most residential. Initializing from quantiles of
    that share, rather than at random, gives the same activity types on every run and for any number of tracts.
    """
    profiles = materialize(profiles)
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias(
        "mean"
    )
    cluster_id = _daytime_quantile(profiles, num_clusters)
    max_reassignments = CONVERGENCE_THRESHOLD * profiles.count()
    centroids = profiles.groupBy(cluster_id.alias("group")).agg(mean_profile).collect()
    while True:
        centroids.sort(key=lambda row: sum(row.mean[slice(*WORKING_HOURS)]))
        activity_type = (
            F.array_position(F.lit([row.group for row in centroids]), cluster_id).cast(
                "int"
            )
            - 1
        )
        distances = _distances([row.mean for row in centroids])
        assignments = profiles.withColumns(
            {"activity_type": activity_type, "distance": distances[activity_type]}
        )
        min_distance = F.array_min(distances)
        cluster_id = F.array_position(distances, min_distance)
        is_reassigned = F.col("distance") - min_distance > _EPSILON
        centroids = (
            assignments.groupBy(cluster_id.alias("group"))
            .agg(mean_profile, F.count_if(is_reassigned).alias("movers"))
            .collect()
        )
        if sum(row.movers for row in centroids) <= max_reassignments:
            return assignments.drop("profile")
