"""Build the contact network incrementally from a ping stream.

A day's homes and earliest ping are unknown until the day ends, so each date uses the previous day's homes and
clock-aligned time bins. If a late-arriving ping changes those homes, the dependent contacts are recomputed.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.clock import floor_timestamp
from pingtrail.operators.contacts import (
    BY_PINGS,
    MEETING,
    aggregate_daily_contacts,
    filter_eligible_homes,
    drop_singleton_cells,
)
from pingtrail.operators.homes import earliest_homes, infer_first_ping_homes
from pingtrail.operators.prepare import DEVICE_DAY
from pingtrail.operators.skew import join_to_pings, apply_per_key
from pingtrail.plans.contacts import CONTACTS
from pingtrail.sources.days import ONE_DAY, collect_distinct_dates
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import CODEC
from pingtrail.sources.scratch import materialize
from pingtrail.streaming.batch_log import BatchLog, device_bucket, time_slice
from pingtrail.streaming.feed import Feed
from pingtrail.streaming.jobs import LIVE_HOMES
from pingtrail.streaming.tables import LiveTable, compute_deltas, sum_deltas
from pingtrail.streaming.tracks import filter_first_ping_candidates

LIVE_CONTACTS = LiveTable(
    "contacts", CONTACTS.schema, lambda deltas_df: sum_deltas(deltas_df, "count")
)

_PRESENCE_SCHEMA = "caid string, obs_date date, bin bigint, cvegeo string, count bigint"
# A weight of 1 assigns a home to a device, and a weight of -1 retracts it.
_RESIDENT_SCHEMA = "caid string, obs_date date, home string, weight bigint"
_CELL_SCHEMA = "obs_date date, bin bigint, cvegeo string, home string, numdev bigint"


def _count_presence(pings_df: DataFrame, bin_seconds: int) -> DataFrame:
    geocoded_df = pings_df.filter(F.col("cvegeo").isNotNull())
    binned_df = geocoded_df.select(
        *DEVICE_DAY, floor_timestamp(bin_seconds).alias("bin"), "cvegeo"
    )
    return apply_per_key(
        binned_df, DEVICE_DAY, lambda df: df.groupBy(binned_df.columns).count()
    )


def _build_presence_cells(presence_df: DataFrame, residents_df: DataFrame) -> DataFrame:
    weighted_count = (F.col("count") * F.col("weight")).alias("numdev")
    return join_to_pings(presence_df, residents_df, DEVICE_DAY).select(
        *MEETING, "home", weighted_count
    )


def _count_contacts(cells: DataFrame) -> DataFrame:
    return aggregate_daily_contacts(drop_singleton_cells(sum_deltas(cells, "numdev")))


def stream_contacts(
    feed: Feed,
    output: str,
    min_residents: int = BY_PINGS.min_residents,
    bin_seconds: int = BY_PINGS.bin_seconds,
) -> DataFrame:
    """Update each date's contact network incrementally. A batch recomputes pairs only for affected bins and tracts."""
    logs_dir = Folder(feed.spark, Folder(feed.spark, output) / "logs")
    first_ping_log = BatchLog(
        feed.spark, logs_dir / "first_pings", LIVE_HOMES.schema, device_bucket()
    )
    presence_log = BatchLog(
        feed.spark, logs_dir / "presence", _PRESENCE_SCHEMA, device_bucket()
    )
    resident_log = BatchLog(
        feed.spark, logs_dir / "residents", _RESIDENT_SCHEMA, device_bucket()
    )
    cell_log = BatchLog(feed.spark, logs_dir / "cells", _CELL_SCHEMA, time_slice("bin"))

    def compute_resident_deltas(dates: Collection[date], batch_id: int) -> DataFrame:
        retractions_df = resident_log.before(batch_id, dates).withColumn(
            "weight", -F.col("weight")
        )
        if not dates:
            return retractions_df
        homes_df = earliest_homes(
            first_ping_log.before(batch_id + 1, [day - ONE_DAY for day in dates])
        )
        current_df = filter_eligible_homes(homes_df, min_residents).select(
            "caid",
            F.date_add("obs_date", 1).alias("obs_date"),
            F.col("cvegeo").alias("home"),
            F.lit(1).cast("long").alias("weight"),
        )
        return (
            sum_deltas(current_df.unionByName(retractions_df), "weight")
            if resident_log.begun_before(batch_id, dates)
            else current_df
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        first_pings_df = materialize(infer_first_ping_homes(batch_df), CODEC)
        prior_pings_df = first_ping_log.related(
            first_pings_df, DEVICE_DAY, batch_id, collect_distinct_dates(first_pings_df)
        )
        _, updated_home_dates = first_ping_log.append(
            filter_first_ping_candidates(first_pings_df, prior_pings_df), batch_id
        )
        new_presence_df, batch_dates = presence_log.append(
            _count_presence(batch_df, bin_seconds), batch_id
        )

        new_dates = set(batch_dates) - set(
            presence_log.begun_before(batch_id, batch_dates)
        )
        stale_dates = [
            day
            for day in presence_log.dates()
            if day > date.min
            and (day in new_dates or day - ONE_DAY in updated_home_dates)
        ]
        resident_deltas_df, resident_dates = resident_log.append(
            compute_resident_deltas(stale_dates, batch_id), batch_id
        )

        residents_df = resident_log.related(
            new_presence_df, DEVICE_DAY, batch_id, batch_dates
        ).unionByName(resident_deltas_df)
        corrections_df = _build_presence_cells(
            presence_log.related(
                resident_deltas_df, DEVICE_DAY, batch_id, resident_dates
            ),
            resident_deltas_df,
        )
        cell_deltas_df, cell_dates = cell_log.append(
            sum_deltas(
                _build_presence_cells(new_presence_df, residents_df).unionByName(
                    corrections_df
                ),
                "numdev",
            ),
            batch_id,
        )
        return compute_deltas(
            _count_contacts,
            cell_log.related(cell_deltas_df, MEETING, batch_id, cell_dates),
            cell_deltas_df,
            ["count"],
        )

    return LIVE_CONTACTS.follow(feed, feed.usable_pings(), output, process_batch)
