"""Preprocessing filters and projections shared by all analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.clock import UTC, is_between_hours
from pingtrail.functions.zones import Zoning
from pingtrail.operators.skew import join_lookup

# The device ID comes first because Spark sorts on a prefix of the first key, and dates have low cardinality.
DEVICE_DAY = ["caid", "obs_date"]

_HASH_BUCKETS = 1_000_000


def is_identified() -> Column:
    """Return whether a ping has a non-null device ID and timestamp."""
    return F.col("caid").isNotNull() & F.col("utc_timestamp").isNotNull()


def assign_zones(pings: DataFrame, zoning: Zoning) -> DataFrame:
    """Return identified pings as ``caid, obs_date, utc_timestamp, zone``; the zone is null if a code is missing."""
    return pings.filter(is_identified()).select(
        *DEVICE_DAY, "utc_timestamp", zoning.code().alias("zone")
    )


def get_located_pings(pings: DataFrame, zoning: Zoning) -> DataFrame:
    """Drop pings with a missing zone code and apply ``assign_zones``."""
    for col_name in zoning.needs:
        pings = pings.filter(F.col(col_name).isNotNull())
    return assign_zones(pings, zoning)


def restrict_to_zones(pings: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Filter pings to tracts in ``allowlist``. Null and duplicate entries have no effect."""
    return join_lookup(
        pings, allowlist.select("cvegeo").distinct(), ["cvegeo"], "left_semi"
    ).select(pings.columns)


def filter_by_clock_window(
    pings: DataFrame, start_hour: int, end_hour: int, time_zone: str = UTC
) -> DataFrame:
    """Keep pings between ``start_hour`` (inclusive) and ``end_hour`` (exclusive) on their observation date."""
    return pings.filter(is_between_hours(start_hour, end_hour, time_zone))


def build_tract_catalog(pings: DataFrame) -> DataFrame:
    """Return the distinct non-null tract codes."""
    return pings.filter(F.col("cvegeo").isNotNull()).select("cvegeo").distinct()


def sample_devices(pings: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all pings for a ``fraction`` of devices. Hashing the ID keeps the sample stable as new data arrives."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "caid"), F.lit(_HASH_BUCKETS))
    return pings.filter(is_identified() & (bucket < round(fraction * _HASH_BUCKETS)))
