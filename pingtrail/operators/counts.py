"""Device counts by home zone and by time of first daily ping."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import share_of_group_total
from pingtrail.functions.clock import UTC, local_hour_to_timestamp
from pingtrail.functions.zones import MUNICIPALITY, normalize_municipality_key
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings

# Cutoff hour between early and late devices, and the labels of the two groups.
ACTIVATION_HOUR = 8
EARLY, LATE = "antes_08", "despues_08"


def count_homes(homes: DataFrame, zone_col: str) -> DataFrame:
    """Count devices (``num_dispositivos``) per date and home zone. Expects one row per device and date."""
    return homes.groupBy("obs_date", zone_col).agg(
        F.count("*").alias("num_dispositivos")
    )


def activation_group(first_ts_col: str, time_zone: str = UTC) -> Column:
    """Return ``EARLY`` if the first ping is strictly before 08:00 on its date, otherwise ``LATE``."""
    return F.when(
        F.col(first_ts_col) < local_hour_to_timestamp(ACTIVATION_HOUR, time_zone), EARLY
    ).otherwise(LATE)


def get_first_activations(pings: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Return each device's first located timestamp per date as ``obs_date, caid, primer_ping, grupo``."""
    first_pings = (
        get_located_pings(pings, MUNICIPALITY)
        .groupBy(*DEVICE_DAY)
        .agg(F.min("utc_timestamp").alias("primer_ping"))
    )
    return first_pings.select(
        "obs_date",
        "caid",
        "primer_ping",
        activation_group("primer_ping", time_zone).alias("grupo"),
    )


def count_activations_by_day(activations: DataFrame) -> DataFrame:
    """Count early and late devices, with one row per date (``fecha``) and 0 for an empty group."""
    count_exprs = [
        F.count_if(F.col("grupo") == group).alias(group) for group in (EARLY, LATE)
    ]
    return activations.groupBy(F.col("obs_date").alias("fecha")).agg(*count_exprs)


def compare_methods(
    counts_by_method: Mapping[str, DataFrame], base_method: str
) -> DataFrame:
    """Pivot municipality counts by method, restricted to the dates covered by ``base_method``.

    Keys are normalized to five characters, and counts with the same normalized key are summed. Each method produces
    a ``num_dispositivos_<method>`` column, which is 0 where the method has no row for the municipality and date.
    """
    tagged_dfs = (
        df.withColumn("method", F.lit(method))
        for method, df in counts_by_method.items()
    )
    combined = functools.reduce(DataFrame.unionByName, tagged_dfs)
    sum_exprs = [
        F.sum(
            F.when(F.col("method") == method, F.col("num_dispositivos")).otherwise(0)
        ).alias(f"num_dispositivos_{method}")
        for method in counts_by_method
    ]
    base_dates = F.broadcast(
        counts_by_method[base_method].select("obs_date").distinct()
    )
    normalized_key = normalize_municipality_key(F.col("cve_mun_full")).alias(
        "cve_mun_full"
    )
    return (
        combined.join(base_dates, "obs_date", "left_semi")
        .groupBy("obs_date", normalized_key)
        .agg(*sum_exprs)
    )


def find_changed_counts(
    old_counts: DataFrame, new_counts: DataFrame, zone_col: str
) -> DataFrame:
    """Return the dates and zones where ``old_count`` and ``new_count`` differ, treating missing counts as 0."""
    combined = old_counts.withColumnRenamed(
        "num_dispositivos", "old_count"
    ).unionByName(
        new_counts.withColumnRenamed("num_dispositivos", "new_count"),
        allowMissingColumns=True,
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("old_count", "new_count")
    ]
    return (
        combined.groupBy("obs_date", zone_col)
        .agg(*sum_exprs)
        .filter(F.col("old_count") != F.col("new_count"))
    )


def compute_population_shift(counts: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compare daily municipality ``counts`` with the counts expected from ``baseline``.

    ``expected`` is the municipality's share of all baseline counts times the date's total, so uniform panel attrition
    does not register as a shift. ``ratio`` is null where ``expected`` is 0. A baseline municipality with no devices
    on a date in ``counts`` gets a zero-count row.
    """
    zone_col = MUNICIPALITY.column
    count_col = "num_dispositivos"
    baseline_totals = baseline.groupBy(zone_col).agg(F.sum(count_col).alias("usual"))
    with_dates = baseline_totals.withColumn(
        "dates", counts.agg(F.collect_set("obs_date")).scalar()
    )
    daily_baseline = with_dates.select(
        F.explode("dates").alias("obs_date"), zone_col, "usual"
    )
    combined = counts.unionByName(daily_baseline, allowMissingColumns=True)
    totals = combined.groupBy("obs_date", zone_col).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in (count_col, "usual"))
    )
    expected = F.sum(count_col).over(Window.partitionBy("obs_date")) * F.zeroifnull(
        share_of_group_total("usual", "obs_date")
    )
    return (
        totals.withColumn("expected", expected)
        .withColumn("ratio", F.try_divide(count_col, "expected"))
        .drop("usual")
    )
