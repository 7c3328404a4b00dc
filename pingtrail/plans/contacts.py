"""Jobs that publish the daily contact network, maintain its cumulative totals, and run the daily network pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.functions.clock import date_from_parts
from pingtrail.operators.contacts import (
    BY_PINGS,
    ContactRules,
    contacts_to_totals,
    contact_network,
    merge_totals,
)
from pingtrail.operators.visits import visit_network
from pingtrail.plans.backfill import RunReport
from pingtrail.plans.homes import (
    TRACT_HOMES,
    build_home_panel,
    publish_tract_homes,
    filter_to_study_area,
)
from pingtrail.plans.visits import VISITS
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.ledger import ManifestStore
from pingtrail.sources.parquet_tables import BY_DATE, ParquetTable
from pingtrail.sources.pings import Locations, PingSource

CONTACTS = ParquetTable(
    "obs_date date, home1 string, home2 string, contact string, count bigint"
)


def build_contact_network(
    spark: SparkSession,
    pings: Locations,
    homes: str,
    output: str,
    days: Days = ALL_DATES,
    allowlist: str | None = None,
    rules: ContactRules = BY_PINGS,
) -> DataFrame:
    """Write daily contact counts by pair of home tracts and contact tract, using the stored home files.

    An allow-list restricts pings to the listed tracts. The homes should be built with the same allow-list.
    """
    pings_df, dates = PingSource(spark, pings).select(days)
    homes_df, home_dates = TRACT_HOMES.select(spark, homes, Days.of(dates))
    if missing_dates := Days.of(dates).absent_from(home_dates):
        raise FileNotFoundError(
            f"{homes} has no home file for {Days.of(missing_dates)}"
        )
    return CONTACTS.publish(
        contact_network(filter_to_study_area(pings_df, allowlist), homes_df, rules),
        output,
        dates,
    )


class ContactTotals:
    """The cumulative contact network, stored as segments of partial totals named after the dates they cover.

    Each load adds a segment and compacts the latest segments into it while they cover no more dates than it does.
    This size-tiered compaction keeps the number of segments logarithmic and rarely rewrites old totals.
    """

    SCHEMA = "home1 string, home2 string, contact string, count bigint, num_days bigint, last_date date"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._ledger = ManifestStore(spark, path)

    def dates(self) -> list[date]:
        """Return the sorted dates included in the totals."""
        return sorted(
            day for segment in self._ledger.parts() for day in Days.parse(segment).named
        )

    def read(self) -> DataFrame:
        """Return the committed totals, or an empty DataFrame before the first load."""
        return merge_totals(
            self._ledger.read(self.SCHEMA, self._ledger.parts().values())
        )

    def add(self, contacts_df: DataFrame, dates: Sequence[date]) -> None:
        """Add the daily contact networks for new ``dates``. An interrupted load leaves the previous totals intact."""
        segments = list(self._ledger.parts().items())
        covered_dates = set(dates)
        folders_to_compact = []
        while segments and len(
            segment_dates := Days.parse(segments[-1][0]).named
        ) <= len(covered_dates):
            covered_dates |= segment_dates
            folders_to_compact.append(segments.pop()[1])
        totals_df = merge_totals(
            contacts_to_totals(contacts_df).unionByName(
                self._ledger.read(self.SCHEMA, folders_to_compact)
            )
        )
        self._ledger.commit(
            {
                **dict(segments),
                str(Days.of(covered_dates)): self._ledger.write(totals_df),
            }
        )


def load_contact_totals(
    spark: SparkSession, network: str, output: str, days: Days = ALL_DATES
) -> RunReport:
    """Incrementally load the stored daily contact networks into the cumulative totals, each date exactly once."""
    totals = ContactTotals(spark, output)
    loaded_dates = set(totals.dates())
    available_dates = [day for day in CONTACTS.dates(spark, network) if day in days]
    new_dates = [day for day in available_dates if day not in loaded_dates]
    contacts_df = CONTACTS.read(spark, network).filter(BY_DATE.holding(new_dates))
    if new_dates:
        totals.add(contacts_df, new_dates)
    skipped_dates = [day for day in available_dates if day in loaded_dates]
    return RunReport(
        written=new_dates,
        skipped=skipped_dates,
        missing=days.absent_from(available_dates),
        failed=[],
    )


def run_daily_networks(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    rules: ContactRules = BY_PINGS,
) -> DataFrame:
    """Write homes/, contacts/, panel/ and visits/ for each date, all from the same home assignments.

    Returns the stored row counts, total contact weight and total visit pings per date.
    """
    folder = Folder(spark, output)
    pings_df, dates = PingSource(spark, pings).select(days)
    homes_df = publish_tract_homes(pings_df, folder / "homes", dates)
    contacts_df = CONTACTS.publish(
        contact_network(pings_df, homes_df, rules), folder / "contacts", dates
    )
    panel_df = build_home_panel(
        spark, folder / "homes", folder / "panel", Days.of(dates)
    )
    visits_df = VISITS.publish(
        visit_network(pings_df, panel_df), folder / "visits", dates
    )

    home_stats_df = homes_df.groupBy("obs_date").agg(F.count("*").alias("home_rows"))
    contact_stats_df = contacts_df.groupBy("obs_date").agg(
        F.count("*").alias("contact_rows"), F.sum("count").alias("contact_weight")
    )
    visit_stats_df = visits_df.groupBy(date_from_parts().alias("obs_date")).agg(
        F.count("*").alias("visit_rows"), F.sum("numpings").alias("visit_pings")
    )
    return (
        home_stats_df.join(contact_stats_df, "obs_date", "left")
        .join(visit_stats_df, "obs_date", "left")
        .fillna(0)
    )
