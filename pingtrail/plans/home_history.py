"""Type 2 slowly changing dimension (SCD) of device home tracts, updated incrementally from new and late pings.

The stored table has three kinds of parts: each date's first pings, the periods that ended in each month, and each
device's open period at the end of each month. A load rebuilds from the earliest affected month onward, starting
from the previous month's open periods. Older pings are not read and earlier months are not rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators.homes import (
    homes_to_periods,
    earliest_homes,
    infer_first_ping_homes,
    merge_consecutive_periods,
)
from pingtrail.sources.days import ALL_DATES, Days, collect_distinct_dates
from pingtrail.sources.ledger import ManifestStore
from pingtrail.sources.parquet_tables import BY_DATE, column_names
from pingtrail.sources.pings import Locations, PingSource
from pingtrail.sources.scratch import materialize, scratch_scope

PERIOD_SCHEMA = "caid string, valid_from date, valid_to date, cvegeo string, last_seen date, num_days bigint"
_DAY_SCHEMA = "obs_date date, caid string, cvegeo string, first_ts bigint"


def _select_part_folders(parts: Mapping[str, str], *prefixes: str) -> list[str]:
    return [
        folder for name, folder in sorted(parts.items()) if name.startswith(prefixes)
    ]


def read_home_history(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per device and home period. ``valid_to`` is the next ``valid_from``, or null if still open."""
    store = ManifestStore(spark, path)
    parts = store.parts()
    return store.read(
        PERIOD_SCHEMA,
        _select_part_folders(parts, "ended-")
        + _select_part_folders(parts, "open-")[-1:],
    )


def _rebuild_periods_from(
    first_month: str, store: ManifestStore, parts: Mapping[str, str]
) -> dict[str, str]:
    """Rebuild periods from the daily homes for ``first_month`` and all later months, and return the updated parts."""
    month_by_part = {name: name.partition("-")[2][: len(first_month)] for name in parts}
    updated_parts = {
        name: folder
        for name, folder in parts.items()
        if name.startswith("day-") or month_by_part[name] < first_month
    }
    for month in sorted(
        {
            part_month
            for part_month in month_by_part.values()
            if part_month >= first_month
        }
    ):
        open_periods_df = store.read(
            PERIOD_SCHEMA, _select_part_folders(updated_parts, "open-")[-1:]
        ).drop("valid_to")
        homes_df = store.read(
            _DAY_SCHEMA, _select_part_folders(updated_parts, f"day-{month}")
        )
        periods_df = merge_consecutive_periods(
            open_periods_df.unionByName(homes_to_periods(homes_df))
        )
        part_name = F.when(F.col("valid_to").isNull(), f"open-{month}").otherwise(
            f"ended-{month}"
        )
        updated_parts |= store.write_split(
            periods_df.select(*column_names(PERIOD_SCHEMA), part_name.alias("part"))
        )
    return updated_parts


def load_home_history(
    spark: SparkSession, pings: Locations, output: str, days: Days = ALL_DATES
) -> DataFrame:
    """Merge new or late-arriving pings into the stored home tract history and return the updated history.

    A late ping that precedes a date's first ping can split, merge or remove periods. The result matches a full
    reload. Loads are idempotent, and an interrupted load leaves the previous history intact.
    """
    store, (pings_df, dates) = ManifestStore(spark, output), PingSource(
        spark, pings
    ).select(days)
    parts = store.parts()
    with scratch_scope(spark):
        existing_df = store.read(
            _DAY_SCHEMA, _select_part_folders(parts, *(f"day-{day}" for day in dates))
        )
        homes_df = materialize(
            earliest_homes(infer_first_ping_homes(pings_df).unionByName(existing_df))
        )
        if changed_dates := collect_distinct_dates(homes_df.subtract(existing_df)):
            updates_df = homes_df.filter(BY_DATE.holding(changed_dates)).withColumn(
                "part", F.concat(F.lit("day-"), "obs_date")
            )
            store.commit(
                _rebuild_periods_from(
                    changed_dates[0].isoformat()[:7],
                    store,
                    parts | store.write_split(updates_df),
                )
            )
    return read_home_history(spark, output)
