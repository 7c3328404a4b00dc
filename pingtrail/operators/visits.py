"""The visit network: how often the residents of a ``home`` tract ping in each ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import earliest_ping
from pingtrail.functions.clock import date_from_parts, date_parts
from pingtrail.functions.zones import TRACT
from pingtrail.operators.prepare import DEVICE_DAY, assign_zones
from pingtrail.operators.skew import broadcast_if_small, apply_per_key
from pingtrail.sources.scratch import materialize

MONTH_KEYS = ["year", "month"]


def _aggregate_pings(pings: DataFrame) -> DataFrame:
    """Compute ping count and first timestamp per device, date and tract. Even a shared id has one row per tract."""
    by_tract = assign_zones(pings, TRACT).groupBy(
        *DEVICE_DAY, F.col("zone").alias("location")
    )
    return by_tract.agg(
        F.count("zone").alias("numpings"), F.min("utc_timestamp").alias("utc_timestamp")
    )


def _to_visits(ping_counts: DataFrame) -> DataFrame:
    return ping_counts.withColumns(date_parts()).select(
        *MONTH_KEYS, "day", "caid", "home", "location", "numpings"
    )


def visit_network(pings: DataFrame, panel: DataFrame) -> DataFrame:
    """Count pings per device, date and tract, and join the device's home for that date from the panel.

    Devices missing from the panel are dropped. The home tract counts as a visit, and pings without a tract produce a
    row with a null location and 0 pings. Columns: ``year, month, day, caid, home, location, numpings``.
    """
    homes = panel.select(
        "caid", date_from_parts().alias("obs_date"), F.col("ageb").alias("home")
    )

    def count_pings(df: DataFrame) -> DataFrame:
        return df.groupBy(*DEVICE_DAY, F.col("zone").alias("location")).agg(
            F.count("zone").alias("numpings")
        )

    visits = apply_per_key(
        assign_zones(pings, TRACT).drop("utc_timestamp"),
        DEVICE_DAY,
        lambda regular_pings: count_pings(regular_pings).join(homes, DEVICE_DAY),
        lambda hot_pings: broadcast_if_small(materialize(count_pings(hot_pings))).join(
            homes, DEVICE_DAY
        ),
        weight=0.25,
    )
    return _to_visits(visits)


def first_ping_visits(pings: DataFrame) -> DataFrame:
    """Build the ``visit_network`` for first-ping homes in a single scan, without a stored panel."""
    home = earliest_ping("location").over(Window.partitionBy(*DEVICE_DAY))["code"]
    return _to_visits(_aggregate_pings(pings).withColumn("home", home))


def home_location_totals(visits: DataFrame) -> DataFrame:
    """Sum ``numpings`` per month, home and location."""
    return visits.groupBy(*MONTH_KEYS, "home", "location").agg(
        F.sum("numpings").alias("numpings")
    )


def location_totals(visits: DataFrame) -> DataFrame:
    """Sum each location's monthly pings (``norm``) across all homes."""
    return visits.groupBy(*MONTH_KEYS, "location").agg(F.sum("numpings").alias("norm"))


def pings_per_location(pings: DataFrame) -> DataFrame:
    """Compute ``location_totals`` for all devices directly from pings, without homes or the visit network."""
    month = F.trunc("obs_date", "month").alias("obs_date")
    by_month = assign_zones(pings, TRACT).groupBy(
        month, F.col("zone").alias("location")
    )
    return (
        by_month.agg(F.count("zone").alias("norm"))
        .withColumns(date_parts())
        .select(*MONTH_KEYS, "location", "norm")
    )


def _with_norm_and_cluster(totals: DataFrame, clusters: DataFrame) -> DataFrame:
    # Compute the norm before the join, so a home with two labels fans out without being double-counted.
    with_norm = totals.withColumn(
        "norm", F.sum("numpings").over(Window.partitionBy("location", *MONTH_KEYS))
    )
    labels = clusters.select(
        F.col("cvegeo").alias("home"), F.col("cluster_label").alias("cluster")
    ).distinct()
    return with_norm.join(broadcast_if_small(labels), "home", "left")


def share_by_home(totals: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute each home's share of a location's monthly pings (``norm_numpings``), with one row per cluster label."""
    return _with_norm_and_cluster(totals, clusters).select(
        *MONTH_KEYS,
        "home",
        "location",
        "numpings",
        "cluster",
        F.try_divide("numpings", "norm").alias("norm_numpings"),
    )


def share_by_cluster(
    totals: DataFrame, clusters: DataFrame, merge: bool = False
) -> DataFrame:
    """Compute each home cluster's share of a location's monthly pings.

    To match the existing data series, only homes with equal totals are summed, so a cluster can have several rows
    per location. Set ``merge`` to get exactly one.
    """
    extra_keys = [] if merge else [F.col("numpings").alias("home_total")]
    groups = _with_norm_and_cluster(totals, clusters).groupBy(
        *MONTH_KEYS, "cluster", "location", "norm", *extra_keys
    )
    return groups.agg(F.sum("numpings").alias("numpings")).select(
        *MONTH_KEYS,
        "cluster",
        "location",
        "numpings",
        F.try_divide("numpings", "norm").alias("norm_numpings"),
    )


def location_catchment(visits: DataFrame) -> DataFrame:
    """Compute ping counts, visitor counts and the diversity of visitors' homes per month and tract.

    ``outside_share`` and ``entropy`` cover only pings with a known home, and are null if there are none.
    """
    location_keys = ["obs_month", "location"]
    visits = visits.filter(F.col("location").isNotNull()).withColumn(
        "obs_month", F.concat_ws("-", *MONTH_KEYS)
    )
    # A single pass produces one row per visitor (null home) and one row per home (null caid).
    subtotals = visits.groupingSets(
        [[*location_keys, "caid"], [*location_keys, "home"]],
        *location_keys,
        "caid",
        "home",
    )
    subtotals = subtotals.agg(F.sum("numpings").alias("pings"))
    known_home_pings = F.when(F.col("home").isNotNull(), F.col("pings"))
    nonresident_pings = F.when(
        F.col("home") != F.col("location"), F.col("pings")
    ).otherwise(0)
    entropy = F.log(F.sum(known_home_pings)) - F.sum(
        known_home_pings * F.log(known_home_pings)
    ) / F.sum(known_home_pings)
    return subtotals.groupBy(*location_keys).agg(
        F.sum(F.when(F.col("caid").isNotNull(), F.col("pings"))).alias("norm"),
        F.count("caid").alias("visitors"),
        F.count("home").alias("num_homes"),
        (F.sum(nonresident_pings) / F.sum(known_home_pings)).alias("outside_share"),
        F.when(F.count("home") == 1, 0.0).otherwise(entropy).alias("entropy"),
    )
