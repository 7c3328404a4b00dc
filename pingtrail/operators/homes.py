"""Infer each device's daily home zone from its first ping, its night dwell time, or both."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import (
    earliest_ping,
    highest_scoring,
    share_of_group_total,
)
from pingtrail.functions.clock import (
    UTC,
    is_between_hours,
    local_hour_to_timestamp,
    date_parts,
    month_label,
)
from pingtrail.functions.zones import MUNICIPALITY, TRACT, Zoning
from pingtrail.operators.chunks import take_rows_per_chunk
from pingtrail.operators.prepare import (
    DEVICE_DAY,
    filter_by_clock_window,
    is_identified,
    get_located_pings,
    assign_zones,
)
from pingtrail.operators.skew import join_lookup
from pingtrail.operators.tracks import apply_per_track

# The night window starts at midnight and ends at one of these hours.
SHORT_NIGHT_END_HOUR = 5
LONG_NIGHT_END_HOUR = 8


def _get_earliest_per_chunk(points: DataFrame) -> DataFrame:
    """Keep each chunk's earliest point per device and date, since Spark sorts all input rows for ``earliest_ping``."""
    group_keys = DEVICE_DAY

    def get_earliest_indices(chunk: pa.Table) -> pa.Array:
        # Arrow sorts strings bytewise with nulls last, matching ``earliest_ping``.
        sort_indices = pc.sort_indices(
            chunk, [("utc_timestamp", "ascending"), ("zone", "ascending")]
        )
        ranked = (
            chunk.select(group_keys)
            .take(sort_indices)
            .append_column("rank", pa.array(np.arange(len(sort_indices))))
        )
        min_ranks = ranked.group_by(group_keys, use_threads=False).aggregate(
            [("rank", "min")]
        )
        return sort_indices.take(min_ranks["rank_min"].combine_chunks())

    return take_rows_per_chunk(points, get_earliest_indices)


def infer_first_ping_homes(
    pings: DataFrame, zoning: Zoning = TRACT, skip_unlocated: bool = False
) -> DataFrame:
    """Return the zone of each device's earliest ping per date as ``obs_date, caid, <zone>, first_ts``.

    If the earliest ping has no zone, the home is null. Set ``skip_unlocated`` to ignore pings without a zone.
    """
    points = (
        get_located_pings(pings, zoning)
        if skip_unlocated
        else assign_zones(pings, zoning)
    )
    first_pings = (
        _get_earliest_per_chunk(points)
        .groupBy(*DEVICE_DAY)
        .agg(earliest_ping("zone").alias("first"))
    )
    return first_pings.select(
        "obs_date",
        "caid",
        F.col("first.code").alias(zoning.column),
        F.col("first.utc_timestamp").alias("first_ts"),
    )


def earliest_homes(homes: DataFrame) -> DataFrame:
    """Merge first-ping tract homes from several batches of pings, keeping the earliest per device and date."""
    return infer_first_ping_homes(homes.withColumnRenamed("first_ts", "utc_timestamp"))


def _night_gap(end_hour: int, time_zone: str) -> Column:
    """Return the seconds since the previous ping if both are in the same zone and night window, otherwise null."""
    is_stay = (F.col("previous_zone") == F.col("zone")) & (
        F.col("previous_ts") >= local_hour_to_timestamp(0, time_zone)
    )
    gap = F.when(is_stay, F.col("utc_timestamp") - F.col("previous_ts")).when(
        F.col("copies") > 1, 0
    )
    return F.when(is_between_hours(0, end_hour, time_zone), gap)


def _aggregate_dwell_by_zone(
    steps: DataFrame, end_hours: Sequence[int], time_zone: str
) -> DataFrame:
    return steps.groupBy(*DEVICE_DAY, "zone").agg(
        F.min("utc_timestamp").alias("utc_timestamp"),
        *(
            F.sum(_night_gap(hour, time_zone)).alias(f"dwell_{hour}")
            for hour in end_hours
        ),
    )


def compute_night_dwell(
    pings: DataFrame,
    zoning: Zoning = MUNICIPALITY,
    end_hours: Sequence[int] = (SHORT_NIGHT_END_HOUR, LONG_NIGHT_END_HOUR),
    time_zone: str = UTC,
) -> DataFrame:
    """Compute dwell time in seconds per device and zone, from midnight to each of ``end_hours``.

    Only gaps between consecutive night pings in the same zone count, regardless of length. Zones without
    such a pair are omitted. Columns: ``end_hour, obs_date, caid, <zone>, tiempo_total``.
    """
    night_pings = filter_by_clock_window(
        get_located_pings(pings, zoning), 0, max(end_hours), time_zone
    )
    dwell = apply_per_track(
        night_pings,
        lambda steps, _: _aggregate_dwell_by_zone(steps, end_hours, time_zone),
    )
    dwell_structs = [
        F.struct(
            F.lit(hour).alias("end_hour"), F.col(f"dwell_{hour}").alias("tiempo_total")
        )
        for hour in end_hours
    ]
    unpivoted = dwell.select(
        *DEVICE_DAY, "zone", F.inline(F.array(*dwell_structs))
    ).filter(F.col("tiempo_total").isNotNull())
    return unpivoted.select(
        "end_hour",
        "obs_date",
        "caid",
        F.col("zone").alias(zoning.column),
        "tiempo_total",
    )


def _build_home_candidates(
    points: DataFrame, end_hours: Sequence[int], time_zone: str
) -> DataFrame:
    """Return the ``first`` ping and the longest-dwell zone (``night_<hour>``), if any, per device and date."""

    def aggregate_candidates(steps: DataFrame) -> DataFrame:
        night_exprs = [
            highest_scoring("zone", F.col(f"dwell_{hour}")).alias(f"night_{hour}")
            for hour in end_hours
        ]
        zone_dwell = _aggregate_dwell_by_zone(steps, end_hours, time_zone)
        return zone_dwell.groupBy(*DEVICE_DAY).agg(
            earliest_ping("zone").alias("first"), *night_exprs
        )

    return apply_per_track(points, lambda steps, _: aggregate_candidates(steps))


def night_homes(
    pings: DataFrame,
    zoning: Zoning = MUNICIPALITY,
    end_hour: int = SHORT_NIGHT_END_HOUR,
    time_zone: str = UTC,
) -> DataFrame:
    """Return the zone with the longest night dwell as ``obs_date, caid, <zone>``, omitting devices with none."""
    night_pings = filter_by_clock_window(
        get_located_pings(pings, zoning), 0, end_hour, time_zone
    )
    homes = _build_home_candidates(
        night_pings, [end_hour], time_zone
    ).withColumnRenamed(f"night_{end_hour}", zoning.column)
    return homes.filter(F.col(zoning.column).isNotNull()).select(
        "obs_date", "caid", zoning.column
    )


def hybrid_homes(
    pings: DataFrame,
    zoning: Zoning = MUNICIPALITY,
    end_hour: int = SHORT_NIGHT_END_HOUR,
    time_zone: str = UTC,
) -> DataFrame:
    """Return each device's night home, falling back to the zone of its first located ping.

    Every located device gets one row per date: ``obs_date, caid, <zone>, method, first_ts``.
    """
    night_zone = F.col(f"night_{end_hour}")
    return _build_home_candidates(
        get_located_pings(pings, zoning), [end_hour], time_zone
    ).select(
        "obs_date",
        "caid",
        F.coalesce(night_zone, "first.code").alias(zoning.column),
        F.when(night_zone.isNotNull(), "night").otherwise("first_ping").alias("method"),
        F.col("first.utc_timestamp").alias("first_ts"),
    )


def compute_method_agreement(
    pings: DataFrame, zoning: Zoning = MUNICIPALITY, time_zone: str = UTC
) -> DataFrame:
    """Count, per date, the devices with a home in each night window and those on which each pair of methods agrees."""
    first_ping_zone = F.col("first.code")
    short_night_zone = F.col(f"night_{SHORT_NIGHT_END_HOUR}")
    long_night_zone = F.col(f"night_{LONG_NIGHT_END_HOUR}")
    candidates = _build_home_candidates(
        get_located_pings(pings, zoning),
        [SHORT_NIGHT_END_HOUR, LONG_NIGHT_END_HOUR],
        time_zone,
    )
    return candidates.groupBy("obs_date").agg(
        F.count("*").alias("devices"),
        F.count(short_night_zone).alias("night_05"),
        F.count(long_night_zone).alias("night_08"),
        F.count_if(first_ping_zone == short_night_zone).alias("same_first_05"),
        F.count_if(first_ping_zone == long_night_zone).alias("same_first_08"),
        F.count_if(short_night_zone == long_night_zone).alias("same_05_08"),
    )


def home_summary(
    homes: DataFrame, zone_col: str, by: Sequence[str] = ("obs_date",)
) -> DataFrame:
    """Count ``devices``, including those with a null home, and distinct home ``zones`` per group."""
    return homes.groupBy(*by).agg(
        F.count("*").alias("devices"), F.count_distinct(zone_col).alias("zones")
    )


def summarize_first_ping_homes(pings: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Summarize homes in one pass at each ``level``: tract, municipality code without state, and allowlisted tract."""
    allowed_tracts = (
        allowlist.select("cvegeo").distinct().withColumn("listed", F.lit(True))
    )
    flagged = join_lookup(
        pings.filter(is_identified()), allowed_tracts, ["cvegeo"], "left"
    )
    first_pings = flagged.groupBy(*DEVICE_DAY).agg(
        earliest_ping("cvegeo").alias("tract"),
        earliest_ping("cve_mun").alias("municipality"),
        earliest_ping("cvegeo", among=F.col("listed")).alias("tract_in_zones"),
    )
    homes = (
        first_pings.drop("caid")
        .unpivot("obs_date", None, "level", "first")
        .filter(F.col("first").isNotNull())
    )
    return home_summary(homes, "first.code", by=["obs_date", "level"])


def home_panel(homes: DataFrame) -> DataFrame:
    """Convert daily tract homes to the panel schema: ``date, year, month, day, caid, ageb``."""
    return homes.withColumns(date_parts()).select(
        F.col("obs_date").alias("date"),
        "year",
        "month",
        "day",
        "caid",
        F.col("cvegeo").alias("ageb"),
    )


def infer_usual_homes(homes: DataFrame, zone_col: str) -> DataFrame:
    """Return each device's most frequent non-null home per month, with supporting counts.

    Columns: ``obs_month, caid, <zone>, home_days, days_seen, num_homes``.
    """
    day_counts = homes.groupBy("caid", month_label().alias("obs_month"), zone_col).agg(
        F.count("*").alias("days")
    )
    days_at_home = F.when(F.col(zone_col).isNotNull(), F.col("days"))
    usual_homes = day_counts.groupBy("caid", "obs_month").agg(
        highest_scoring(zone_col, days_at_home).alias(zone_col),
        F.coalesce(F.max(days_at_home), F.lit(0)).alias("home_days"),
        F.sum("days").alias("days_seen"),
        F.count(zone_col).alias("num_homes"),
    )
    return usual_homes.select(
        "obs_month", "caid", zone_col, "home_days", "days_seen", "num_homes"
    )


def compute_relocation_flows(
    usual_homes: DataFrame, zone_col: str, min_days: int = 2
) -> DataFrame:
    """Count devices by their usual home in one calendar month (``from_mun``) and the next (``to_mun``).

    A usual home must be observed on at least ``min_days`` dates. Devices whose home is unchanged are included.
    """
    month = F.to_date("obs_month", "yyyy-MM")
    device_window = Window.partitionBy("caid").orderBy("obs_month")
    transitions = usual_homes.filter(F.col("home_days") >= min_days).select(
        "obs_month",
        F.when(
            F.lag(month).over(device_window) == F.add_months(month, -1),
            F.lag(zone_col).over(device_window),
        ).alias("from_mun"),
        F.col(zone_col).alias("to_mun"),
    )
    flows = transitions.filter(F.col("from_mun").isNotNull()).groupBy(
        "obs_month", "from_mun", "to_mun"
    )
    return flows.agg(F.count("*").alias("devices")).withColumn(
        "share", share_of_group_total("devices", "obs_month", "from_mun")
    )


def homes_to_periods(homes: DataFrame) -> DataFrame:
    """Convert non-null daily tract homes to one-day periods: ``caid, valid_from, cvegeo, last_seen, num_days``."""
    obs_date = F.col("obs_date")
    return homes.filter(F.col("cvegeo").isNotNull()).select(
        "caid",
        obs_date.alias("valid_from"),
        "cvegeo",
        obs_date.alias("last_seen"),
        F.lit(1).cast("long").alias("num_days"),
    )


def merge_consecutive_periods(periods: DataFrame) -> DataFrame:
    """Merge each device's consecutive periods with the same home and set ``valid_to`` to the next period's start."""
    device_window = Window.partitionBy("caid").orderBy("valid_from")
    flagged = periods.withColumn(
        "moved", F.col("cvegeo") != F.lag("cvegeo").over(device_window)
    )
    merged = (
        flagged.withColumn("period", F.count_if("moved").over(device_window))
        .groupBy("caid", "period", "cvegeo")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("num_days").alias("num_days"),
        )
    )
    return merged.withColumn("valid_to", F.lead("valid_from").over(device_window)).drop(
        "period"
    )
