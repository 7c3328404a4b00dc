"""Access to a dataset directory that stores pings and reference tables, each as ``<name>.parquet``."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.lookups import write_lookup
from pingtrail.sources.pings import (
    DAY_FOLDER_GLOB,
    PingLocation,
    PingSource,
    write_pings,
)
from pingtrail.sources.scratch import scratch_path

SCHEMAS = {
    "zone_allowlist": "cvegeo string, nom_loc string, remark string",
    "zone_clusters": "cvegeo string, cluster_label string, remark string",
    "municipalities": "cve_mun_full string, nom_mun string, population bigint, x_km double, y_km double",
    "home_survey": "response_id bigint, caid string, answered_at timestamp, declared_mun string",
}


@dataclass(frozen=True)
class Study:
    """Report configuration: the ``data`` directory, the ``days`` of pings to read, and the study's reference dates.

    Travel is compared with the week starting on ``baseline_week``, and an outbreak begins at midnight UTC on
    ``outbreak_start``. Model training excludes self-reported homes and pings on or after their ``held_out`` dates.
    """

    data: str
    days: Days = ALL_DATES
    baseline_week: date = date(2020, 3, 15)
    outbreak_start: date = date(2020, 3, 15)
    held_out_answers: date = date(2020, 3, 27)
    held_out_pings: date = date(2020, 4, 1)


# A plain path is shorthand for a Study covering all dates.
DataFolder = str | Study


class Dataset:
    """Expose a directory's tables as DataFrames or in the file formats that jobs expect."""

    def __init__(self, spark: SparkSession, data_dir: DataFolder) -> None:
        self.spark = spark
        self.study = data_dir if isinstance(data_dir, Study) else Study(data_dir)

    def path(self, table_name: str) -> str:
        """Return the table's Parquet path."""
        return posixpath.join(self.study.data, f"{table_name}.parquet")

    def location(self, table_name: str = "pings") -> PingLocation:
        """Return the location of a ping table, restricted to the study's dates."""
        return PingLocation(self.path(table_name), self.study.days)

    def table(self, table_name: str) -> DataFrame:
        """Read a reference table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def pings(self) -> DataFrame:
        """Read the pings for the study's dates."""
        return PingSource(self.spark, self.location()).read()

    def export_day_folders(self) -> str:
        """Write the pings as daily partitions in a new scratch directory and return its path."""
        path = scratch_path(self.spark, "pings")
        write_pings(self.pings(), path)
        return path

    def day_folders(self) -> PingLocation:
        """Return the location of the pings partitioned by day, exporting a partitioned copy if needed."""
        day_partitions = Folder(self.spark, self.path("pings")).glob(DAY_FOLDER_GLOB)
        return (
            self.location()
            if day_partitions
            else PingLocation(self.export_day_folders())
        )

    def export_sheet(self, table_name: str) -> str:
        """Export all columns of a tract lookup table to a new CSV file and return its path."""
        path = f"{scratch_path(self.spark, 'lookup')}/{table_name}.csv"
        write_lookup(self.table(table_name), path)
        return path
