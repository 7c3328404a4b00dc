"""Mobility indicators: stay-at-home rate, commuting, travel range, hourly presence and exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import (
    earliest_ping,
    highest_scoring,
    share_of_group_total,
)
from pingtrail.functions.clock import (
    is_between_hours,
    is_weekend,
    month_label,
    is_within_obs_date,
    floor_timestamp,
    utc_hour,
)
from pingtrail.functions.zones import MUNICIPALITY, TRACT, municipality_of_tract
from pingtrail.operators.geography import get_municipality_centres
from pingtrail.operators.homes import SHORT_NIGHT_END_HOUR
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings
from pingtrail.operators.skew import broadcast_if_small, join_lookup, apply_per_key
from pingtrail.sources.scratch import materialize

# From 09:00 (inclusive) to 17:00 (exclusive).
WORKING_HOURS = (9, 17)


def stay_at_home_index(pings: DataFrame) -> DataFrame:
    """Compute the ``share`` of devices observed in only one tract, per date and home municipality.

    Only devices with at least two distinct ping timestamps are counted, since a single one cannot show a move.
    """
    device_days = get_located_pings(pings, TRACT).groupBy(*DEVICE_DAY)
    device_days = device_days.agg(
        earliest_ping("zone").alias("first"),
        F.max("utc_timestamp").alias("last_ts"),
        (F.min("zone") == F.max("zone")).alias("stayed"),
    )
    eligible_days = device_days.filter(F.col("last_ts") > F.col("first.utc_timestamp"))
    totals = eligible_days.groupBy(
        "obs_date", municipality_of_tract(F.col("first.code")).alias("cve_mun_full")
    ).agg(F.count("*").alias("devices"), F.count_if("stayed").alias("stayed"))
    return totals.withColumn("share", F.col("stayed") / F.col("devices"))


def commuting_matrix(pings: DataFrame) -> DataFrame:
    """Count devices by their most frequent night-time tract (``home``) and working-hours tract (``workplace``)."""
    is_night = is_between_hours(0, SHORT_NIGHT_END_HOUR)
    is_work_time = is_between_hours(*WORKING_HOURS) & ~is_weekend()
    grouped_pings = (
        get_located_pings(pings, TRACT)
        .filter(is_night | is_work_time)
        .groupBy("caid", "zone", is_night.alias("at_night"))
    )
    date_counts_by_device = grouped_pings.agg(
        F.count_distinct("obs_date").alias("dates")
    ).groupBy("caid")
    commuters = date_counts_by_device.agg(
        highest_scoring("zone", F.when(F.col("at_night"), F.col("dates"))).alias(
            "home"
        ),
        highest_scoring("zone", F.when(~F.col("at_night"), F.col("dates"))).alias(
            "workplace"
        ),
    ).dropna()
    flows = commuters.groupBy("home", "workplace").agg(F.count("*").alias("devices"))
    return flows.withColumn("share", share_of_group_total("devices", "home"))


def hourly_presence(pings: DataFrame) -> DataFrame:
    """Count ``residents`` and ``visitors`` per date, UTC hour and municipality.

    A ping timestamped outside its ``obs_date`` can determine the first-ping home, but does not count as a presence.
    """
    hour = F.when(is_within_obs_date(), utc_hour()).alias("utc_hour")
    presences = get_located_pings(pings, MUNICIPALITY).groupBy(
        *DEVICE_DAY, hour, "zone"
    )
    presences = presences.agg(F.min("utc_timestamp").alias("utc_timestamp"))
    home = earliest_ping("zone").over(Window.partitionBy(*DEVICE_DAY))["code"]
    flagged = presences.withColumn("at_home", F.col("zone") == home).filter(
        F.col("utc_hour").isNotNull()
    )
    return flagged.groupBy(
        "obs_date", "utc_hour", F.col("zone").alias("cve_mun_full")
    ).agg(
        F.count_if("at_home").alias("residents"),
        F.count_if(~F.col("at_home")).alias("visitors"),
    )


def compute_travel_range(pings: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute location ``entropy`` and radius of gyration (``gyration_km``) per device and month.

    Each ping is placed at its municipality's centre; those without a known centre are ignored.
    """
    device_month_keys = ["caid", "obs_month"]
    ping_counts = (
        get_located_pings(pings, MUNICIPALITY)
        .groupBy("caid", month_label().alias("obs_month"), "zone")
        .count()
    )
    locations = ping_counts.join(
        broadcast_if_small(get_municipality_centres(municipalities)), "zone"
    )
    window = Window.partitionBy(*device_month_keys)
    dx, dy = (
        F.col(axis)
        - F.sum(F.col(axis) * F.col("count")).over(window) / F.sum("count").over(window)
        for axis in ("x_km", "y_km")
    )
    locations = locations.withColumns(
        {
            "share": share_of_group_total("count", *device_month_keys),
            "offset": dx * dx + dy * dy,
        }
    )
    share = F.col("share")
    has_multiple_zones = F.count("*") > 1
    return locations.groupBy("obs_month", "caid").agg(
        F.sum("count").alias("num_pings"),
        F.count("*").alias("places"),
        F.when(has_multiple_zones, -F.sum(share * F.log(share)))
        .otherwise(0.0)
        .alias("entropy"),
        F.when(has_multiple_zones, F.sqrt(F.sum(share * F.col("offset"))))
        .otherwise(0.0)
        .alias("gyration_km"),
    )


def device_exposure(pings: DataFrame, bin_seconds: int = 300) -> DataFrame:
    """Compute each device's daily total (``exposure``) and ``peak`` count of other devices in its tract and time bin.

    Devices are counted once per cell (tract, time bin and date), which avoids a pairwise self-join. Partitioning by
    tract and date lets one task pre-aggregate most of a device's cells. Skewed tracts are partitioned by cell
    instead, and cells that are still too large for one task are aggregated separately and joined back.
    """
    cell_keys = ["zone", "bin", "obs_date"]

    def count_with_window(df: DataFrame) -> DataFrame:
        return df.distinct().withColumn(
            "company", F.count("*").over(Window.partitionBy(*cell_keys)) - 1
        )

    def count_with_join(df: DataFrame) -> DataFrame:
        presences = materialize(df.distinct())
        return join_lookup(
            presences,
            materialize(
                presences.groupBy(*cell_keys).agg((F.count("*") - 1).alias("company"))
            ),
            cell_keys,
        )

    def count_per_cell(df: DataFrame) -> DataFrame:
        return apply_per_key(df, cell_keys, count_with_window, count_with_join)

    binned = (
        get_located_pings(pings, TRACT)
        .withColumn("bin", floor_timestamp(bin_seconds))
        .select("caid", *cell_keys)
    )
    cell_exposure = apply_per_key(
        binned, ["zone", "obs_date"], count_with_window, count_per_cell
    )
    return cell_exposure.groupBy("obs_date", "caid").agg(
        F.count("*").alias("cells"),
        F.sum("company").alias("exposure"),
        F.max("company").alias("peak"),
    )
