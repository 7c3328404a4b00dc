"""Jobs that publish the visit network, the visit shares and the visitor sketches."""

from __future__ import annotations

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators import visits
from pingtrail.operators.sketches import daily_visitor_sketches
from pingtrail.plans.homes import (
    PANEL,
    TRACT_HOMES,
    build_home_panel,
    publish_tract_homes,
    filter_to_study_area,
)
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.lookups import CLUSTER_HEADER, read_cluster_map
from pingtrail.sources.parquet_tables import BY_DAY, BY_MONTH, ParquetTable
from pingtrail.sources.pings import Locations, PingSource
from pingtrail.sources.scratch import materialize

# Skip the rebalance: visits are evenly distributed after the shuffle by device, and too large to shuffle again.
VISITS = ParquetTable(
    "year string, month string, day string, caid string, home string, location string, numpings bigint",
    BY_DAY,
    rebalance=False,
)
SHARES_BY_HOME = ParquetTable(
    "year string, month string, home string, location string, numpings bigint, cluster string, norm_numpings double",
    BY_MONTH,
)
SHARES_BY_CLUSTER = ParquetTable(
    "year string, month string, cluster string, location string, numpings bigint, norm_numpings double",
    BY_MONTH,
)
VISITOR_SKETCHES = ParquetTable("obs_date date, cvegeo string, sketch binary")


class VisitShares(NamedTuple):
    """The stored visit shares by home tract and by cluster."""

    by_home: DataFrame
    by_cluster: DataFrame


def build_visit_network(
    spark: SparkSession,
    pings: Locations,
    panel: str,
    output: str,
    days: Days = ALL_DATES,
) -> DataFrame:
    """Write ping counts by tract for each device in a stored home panel, one folder per month."""
    pings_df, dates = PingSource(spark, pings).select(days)
    panel_df = PANEL.read(spark, panel).filter(BY_DAY.holding(dates))
    VISITS.withdraw(spark, output, days.left_empty(dates))
    return VISITS.publish(visits.visit_network(pings_df, panel_df), output, dates)


def run_monthly_visits(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    allowlist: str | None = None,
) -> DataFrame:
    """Build daily homes (homes/), monthly panels (panel/) and the visit network (visits/) from pings.

    An allow-list restricts home tracts only; those devices' visits are counted in every tract. A rerun overwrites
    the months it covers, deleting any of their dates that no longer have pings from all three outputs.
    """
    folder = Folder(spark, output)
    pings_df, dates = PingSource(spark, pings).select(days)
    publish_tract_homes(
        filter_to_study_area(pings_df, allowlist), folder / "homes", dates
    )
    for table, name in ((TRACT_HOMES, "homes"), (PANEL, "panel"), (VISITS, "visits")):
        table.withdraw(spark, folder / name, days.left_empty(dates))
    panel_df = build_home_panel(
        spark, folder / "homes", folder / "panel", Days.of(dates)
    )
    return VISITS.publish(
        visits.visit_network(pings_df, panel_df), folder / "visits", dates
    )


def _read_visit_network(
    spark: SparkSession, network: str
) -> tuple[DataFrame, list[date]]:
    """Read a visit network and its dates from month partitions or a single file named ``*_yyyy_mm.parquet``."""
    visits_df = VISITS.read(spark, network)
    if filename_match := re.search(r"_(\d{4})_(\d{2})\.parquet$", network):
        year, month = filename_match.groups()
        month_days = sorted(Days.month(f"{year}-{month}").named)
        return (
            visits_df.withColumns({"year": F.lit(year), "month": F.lit(month)}),
            month_days,
        )
    return visits_df, VISITS.dates(spark, network)


def compute_visit_shares(
    spark: SparkSession,
    network: str,
    clusters: str,
    output: str,
    days: Days = ALL_DATES,
    label_header: str = CLUSTER_HEADER,
    merge: bool = False,
) -> VisitShares:
    """Write the share of each tract's monthly pings by home tract (by_home/) and by cluster (by_cluster/).

    Each month containing a selected date is computed from all of its stored dates, or deleted if none remain.
    """
    visits_df, stored_dates = _read_visit_network(spark, network)
    months = {
        day.replace(day=1)
        for day in (stored_dates if days.named is None else days.named)
    }
    dates = [day for day in stored_dates if day.replace(day=1) in months]
    days.log_missing(dates, f"visits in {network}")
    cluster_map_df = read_cluster_map(spark, clusters, label_header)
    folder = Folder(spark, output)
    totals_df = materialize(
        visits.home_location_totals(visits_df.filter(BY_MONTH.holding(dates)))
    )
    empty_months = Days.of(months - {day.replace(day=1) for day in dates})
    SHARES_BY_HOME.withdraw(spark, folder / "by_home", empty_months)
    SHARES_BY_CLUSTER.withdraw(spark, folder / "by_cluster", empty_months)
    return VisitShares(
        SHARES_BY_HOME.publish(
            visits.share_by_home(totals_df, cluster_map_df), folder / "by_home", dates
        ),
        SHARES_BY_CLUSTER.publish(
            visits.share_by_cluster(totals_df, cluster_map_df, merge),
            folder / "by_cluster",
            dates,
        ),
    )


def sketch_visitors(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write a mergeable distinct-count sketch of devices for each tract and date, without storing device IDs."""
    pings_df, dates = PingSource(spark, pings).select(days)
    return VISITOR_SKETCHES.publish(daily_visitor_sketches(pings_df), output, dates)
