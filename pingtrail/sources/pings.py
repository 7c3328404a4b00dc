"""Read and write the ping dataset.

A ping location is either partitioned by ``year=/month=/day=``, in which case the date comes from the partition path,
or a plain Parquet table with an ``obs_date`` column. The date is never derived from the ping's timestamp. A date may
span several directories, such as ``month=3`` and ``month=03``. Partitions with invalid dates are logged and skipped.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.functions.clock import date_from_parts, date_parts
from pingtrail.sources.days import ALL_DATES, Days, collect_distinct_dates
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.parquet_tables import (
    BY_DAY,
    ParquetTable,
    column_names,
    with_concurrent_writers,
)
from pingtrail.sources.ping_files import PingFiles, read_ping_files

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["caid", "utc_timestamp", "cve_ent", "cve_mun", "cvegeo"]
PING_COLUMNS = [*REPORT_COLUMNS, "obs_date"]
REPORT_SCHEMA = (
    "caid string, utc_timestamp bigint, cve_ent string, cve_mun string, cvegeo string"
)
PING_SCHEMA = f"{REPORT_SCHEMA}, obs_date date"
LATE_PING_SCHEMA = f"batch_id bigint, received_at timestamp, {PING_SCHEMA}"

# Pings mostly arrive in date order, so skip the shuffle by date before writing.
DAY_FOLDERS = ParquetTable(
    f"{REPORT_SCHEMA}, year string, month string, day string", BY_DAY, rebalance=False
)
DAY_FOLDER_GLOB = "year=*/month=*/day=*"

# Spark's streaming file sink records its committed files in this directory.
STREAM_LOG = "_spark_metadata"


class MissingColumnsError(ValueError):
    """Raised when ping files are missing a required column."""


@dataclass(frozen=True)
class PingLocation:
    """An input path restricted to the dates in ``days``."""

    path: str
    days: Days = ALL_DATES


Locations = str | PingLocation | Sequence[str | PingLocation]


class _PartitionedReader:
    def __init__(
        self, spark: SparkSession, root: Folder, partitions: list[str], days: Days
    ) -> None:
        self._spark, self._root = spark, root
        partition_dates = {
            partition: BY_DAY.date_of(partition) for partition in partitions
        }
        if invalid_partitions := [
            partition for partition, day in partition_dates.items() if day is None
        ]:
            log.warning(
                "Passing over folders of %s that are no dates: %s",
                root.path,
                ", ".join(invalid_partitions),
            )
        self._dates = {
            partition: day
            for partition, day in partition_dates.items()
            if day and day in days
        }

    def dates(self, days: Days, but: Collection[date]) -> list[date]:
        selected = (
            (partition, day)
            for partition, day in self._dates.items()
            if day in days and day not in but
        )
        return [day for partition, day in selected if self._root.holds_data(partition)]

    def read(self, days: Days) -> PingFiles:
        date_by_path = {
            self._root / partition: day
            for partition, day in self._dates.items()
            if day in days
        }
        is_stream_output = self._root.has(STREAM_LOG)
        paths = (
            [self._root.path]
            if is_stream_output
            else sorted(date_by_path, key=date_by_path.get)
        )
        df, missing_cols = read_ping_files(
            self._spark, DAY_FOLDERS.schema, paths, self._root.path
        )
        if is_stream_output:
            df = df.filter(BY_DAY.holding(list(date_by_path.values())))
        return PingFiles(
            df.select(*REPORT_COLUMNS, date_from_parts().alias("obs_date")),
            missing_cols,
        )


class _PlainTableReader:
    def __init__(self, spark: SparkSession, root: Folder, days: Days) -> None:
        self._spark = spark
        self._root = root
        self._days = days

    def _within(self, df: DataFrame, days: Days) -> DataFrame:
        return df.filter((self._days & days).include(F.col("obs_date")))

    def dates(self, days: Days, but: Collection[date]) -> list[date]:
        df = self._spark.read.schema("obs_date date").parquet(self._root.path)
        return [
            day
            for day in collect_distinct_dates(self._within(df, days))
            if day not in but
        ]

    def read(self, days: Days) -> PingFiles:
        base_path = self._root.path if self._root.has_folder("") else None
        df, missing_cols = read_ping_files(
            self._spark, PING_SCHEMA, [self._root.path], base_path
        )
        return PingFiles(self._within(df, days), missing_cols)


def _create_reader(
    spark: SparkSession, location: PingLocation
) -> _PartitionedReader | _PlainTableReader:
    root = Folder(spark, location.path)
    if not root.has():
        raise FileNotFoundError(f"There are no pings at {location.path}")
    partitions = root.glob(DAY_FOLDER_GLOB)
    return (
        _PartitionedReader(spark, root, partitions, location.days)
        if partitions
        else _PlainTableReader(spark, root, location.days)
    )


class PingSource:
    """One or more ping locations, read as a single table with an explicit schema."""

    def __init__(self, spark: SparkSession, locations: Locations) -> None:
        inputs = (
            [locations] if isinstance(locations, (str, PingLocation)) else locations
        )
        ping_locations = [
            PingLocation(location) if isinstance(location, str) else location
            for location in inputs
        ]
        self.spark = spark
        self.paths = [location.path for location in ping_locations]
        self._locations = [
            _create_reader(spark, location) for location in ping_locations
        ]

    def dates(self, days: Days = ALL_DATES, but: Collection[date] = ()) -> list[date]:
        """Return the selected dates that have input, skipping those in ``but`` without listing their partitions."""
        return sorted(
            {day for reader in self._locations for day in reader.dates(days, but)}
        )

    def read(self, days: Days = ALL_DATES, all_columns: bool = False) -> DataFrame:
        """Read all rows for the selected dates. Other daily partitions are pruned before file listing.

        If a file is missing a column, only jobs that use the column fail. With ``all_columns``, this call fails fast.
        """
        results = [reader.read(days) for reader in self._locations]
        errors = [
            f"{file_path} lacks the column {name}"
            for result in results
            for name, file_path in result.lacking.items()
        ]
        if all_columns and errors:
            raise MissingColumnsError("; ".join(errors))
        return functools.reduce(
            DataFrame.unionByName, (result.rows for result in results)
        )

    def select(
        self, days: Days, all_columns: bool = False
    ) -> tuple[DataFrame, list[date]]:
        """Return the rows and available dates for ``days``. Missing dates are logged and skipped."""
        df = self.read(days, all_columns)
        dates = self.dates(days)
        days.log_missing(dates, "pings")
        return df, dates

    def require(self, days: Days) -> DataFrame:
        """Like ``read``, but raise ``FileNotFoundError`` if no file matches any selected date."""
        df = self.read(days)
        if not (df.inputFiles() if days == ALL_DATES else self.dates(days)):
            raise FileNotFoundError(
                f"No ping file in {', '.join(self.paths)} matches the dates {days}"
            )
        return df


def write_pings(pings_df: DataFrame, path: str, dates: Iterable[date] = ()) -> None:
    """Write pings to zero-padded daily partitions, overwriting only the affected dates."""
    DAY_FOLDERS.write(
        with_concurrent_writers(pings_df.withColumns(date_parts())), path, dates
    )


def read_late_pings(
    spark: SparkSession, path: str, days: Days = ALL_DATES
) -> DataFrame:
    """Read pings that arrived after their date was finalized, including their ``batch_id`` and ``received_at``."""
    base_path = path if Folder(spark, path).has_folder("") else None
    df, missing_cols = read_ping_files(spark, LATE_PING_SCHEMA, [path], base_path)
    if missing_cols:
        raise MissingColumnsError(
            f"The late pings at {path} lack the columns {', '.join(missing_cols)}"
        )
    return df.select(column_names(LATE_PING_SCHEMA)).filter(
        days.include(F.col("obs_date"))
    )
