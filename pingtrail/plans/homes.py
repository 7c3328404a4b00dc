"""Jobs that publish each device's daily home and combine the daily files into a panel."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.zones import BARE_MUNICIPALITY
from pingtrail.operators.homes import infer_first_ping_homes, home_panel, home_summary
from pingtrail.operators.prepare import restrict_to_zones
from pingtrail.sources.csv_files import DailyCsv
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder, generate_unique_name
from pingtrail.sources.lookups import read_allowlist
from pingtrail.sources.parquet_tables import BY_DAY, ParquetTable
from pingtrail.sources.pings import Locations, PingSource

log = logging.getLogger(__name__)

TRACT_HOMES = DailyCsv("HomeAssign_StartAGEB", "caid string, cvegeo string")
MUNICIPALITY_HOMES = DailyCsv("HomeAssign_Municipio", "caid string, cve_mun string")
# No rebalance is needed because the input home files are already partitioned by date.
PANEL = ParquetTable(
    "date date, year string, month string, day string, caid string, ageb string",
    BY_DAY,
    rebalance=False,
)
SUMMARIES = "_summaries"


def filter_to_study_area(pings: DataFrame, allowlist: str | None) -> DataFrame:
    """Filter pings to the tracts in an allow-list file, or return all pings if none is given."""
    return (
        pings
        if allowlist is None
        else restrict_to_zones(pings, read_allowlist(pings.sparkSession, allowlist))
    )


def publish_tract_homes(
    pings: DataFrame, output: str, dates: Sequence[date]
) -> DataFrame:
    """Write the first-ping home tracts for ``dates`` and return the stored rows."""
    return TRACT_HOMES.publish(infer_first_ping_homes(pings), output, dates)


def _write_home_summary(homes: DataFrame, zone_col: str, output: str) -> DataFrame:
    """Log daily counts of devices and distinct home zones, and write them to a per-run CSV under _summaries/."""
    summary_rows = sorted(home_summary(homes, zone_col).collect())
    csv_text = "obs_date,devices,zones\n" + "".join(
        f"{day},{num_devices},{num_zones}\n"
        for day, num_devices, num_zones in summary_rows
    )
    Folder(homes.sparkSession, output).write_text(
        f"{SUMMARIES}/{generate_unique_name()}.csv", csv_text
    )
    for day, num_devices, num_zones in summary_rows:
        log.info("%s: %d devices in %d homes", day, num_devices, num_zones)
    return homes


def assign_tract_homes(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    allowlist: str | None = None,
) -> DataFrame:
    """Write each device's daily home tract, based on its first ping, plus daily device and home counts (_summaries/).

    An allow-list restricts pings to the listed tracts, so an outside visitor is assigned its first listed tract.
    """
    pings_df, dates = PingSource(spark, pings).select(days)
    return _write_home_summary(
        publish_tract_homes(filter_to_study_area(pings_df, allowlist), output, dates),
        "cvegeo",
        output,
    )


def assign_municipality_homes(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Write the bare municipality code of each device's first daily ping, plus daily device and home counts."""
    pings_df, dates = PingSource(spark, pings).select(days)
    homes_df = MUNICIPALITY_HOMES.publish(
        infer_first_ping_homes(pings_df, BARE_MUNICIPALITY), output, dates
    )
    return _write_home_summary(homes_df, "cve_mun", output)


def build_home_panel(
    spark: SparkSession, homes: str, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Combine the daily home tract files for a date range into a Parquet panel, one folder per month.

    Selected dates that no longer have a home file are deleted from the panel.
    """
    homes_df, dates = TRACT_HOMES.select(spark, homes, days)
    PANEL.withdraw(spark, output, days.left_empty(dates))
    return PANEL.publish(home_panel(homes_df), output, dates)
