"""CSV exports: date-stamped daily outputs and single-file summaries.

Round trips are lossless. A null is an empty field, an empty string is ``""``, and whitespace, quotes and
line breaks are preserved. Output is written to a hidden staging path and renamed on completion.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import SUCCESS_MARKER, DirectoryEntry, Folder
from pingtrail.sources.parquet_tables import column_names

_DATE_SUFFIX = r"_(\d{4}_\d{2}_\d{2})\.csv"

# Spark reads "" as null unless the null marker is something else. These code points are not valid in text.
_UNUSED_NULL_MARKER = "\uffff\ufffe\ufdd0 no value \ufdef\ufffe\uffff"

# On local disks, Hadoop writes a checksum next to each file, which makes reads fail after a manual edit.
_NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for RFC 4180 CSV files with a header."""
    return spark.read.options(
        header=True, escape='"', multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**_NO_LOCAL_CHECKSUMS).options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=0,
    )


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[str | Column]
) -> None:
    """Write a small table (about one row per zone or date) as a single sorted CSV file at ``path``."""
    parent, name = posixpath.split(path)
    folder = Folder(df.sparkSession, parent or ".")
    if folder.has_folder(name):
        raise IsADirectoryError(f"{path} is a folder; give the path of a CSV file")
    with folder.staging() as staging_dir:
        _csv_writer(df.repartition(1).sortWithinPartitions(*order_by)).csv(
            folder / f"{staging_dir}/sheet"
        )
        (part_file,) = folder.entries(f"{staging_dir}/sheet")
        folder.replace(f"{staging_dir}/sheet/{part_file.name}", name)


@dataclass(frozen=True)
class DailyCsv:
    """Daily CSV outputs named ``<prefix>_yyyy_mm_dd.csv``; the date is stored only in the name.

    Zone-level tables set ``ranked_by``, so each date is a single file sorted by that column in descending
    order. Device-level tables are unbounded in size, so each date is a directory of part files.
    ``reads`` is an optional regular expression for accepting multiple prefixes on read.
    """

    prefix: str
    schema: str
    ranked_by: str | None = None
    reads: str | None = None

    def name(self, day: date) -> str:
        """Return the output name for ``day``."""
        return f"{self.prefix}_{day:%Y_%m_%d}.csv"

    def write(self, df: DataFrame, path: str, dates: Iterable[date]) -> None:
        """Overwrite only ``dates``, in a single Spark job. Dates without rows get a header-only file."""
        columns = column_names(self.schema)
        output_df = df.select("obs_date", *columns)
        if self.ranked_by:
            output_df = output_df.repartition("obs_date").sortWithinPartitions(
                "obs_date", F.desc(self.ranked_by), *columns
            )
        else:
            output_df = output_df.hint("rebalance", "obs_date")
        folder = Folder(df.sparkSession, path)
        with folder.staging() as staging_dir:
            _csv_writer(output_df).partitionBy("obs_date").csv(
                folder / f"{staging_dir}/days"
            )
            existing_outputs = self._finished(folder, ALL_DATES) if self.reads else {}
            for day in dates:
                if existing_outputs.get(day, self.name(day)) != self.name(day):
                    folder.retire(existing_outputs[day])
                self._move_into_place(
                    folder,
                    f"{staging_dir}/days/obs_date={day}",
                    self.name(day),
                    columns,
                )

    def publish(self, df: DataFrame, path: str, dates: Sequence[date]) -> DataFrame:
        """Write ``dates``, then read them back from storage."""
        self.write(df, path, dates)
        return self.read(df.sparkSession, path, Days.of(dates))

    def _move_into_place(
        self, folder: Folder, staged_path: str, name: str, columns: list[str]
    ) -> None:
        if not folder.has(staged_path):
            folder.write_text(f"{staged_path}/part-00000.csv", ",".join(columns) + "\n")
        if self.ranked_by:
            (part_file,) = folder.entries(staged_path)
            folder.replace(f"{staged_path}/{part_file.name}", name)
        else:
            # Directory renames are not atomic on object stores, so only the success marker signals completion.
            folder.replace(staged_path, name)
            folder.write_text(f"{name}/{SUCCESS_MARKER}")

    def _date_of(self, entry: DirectoryEntry) -> date | None:
        match = re.fullmatch(
            f"(?:{self.reads or re.escape(self.prefix)}){_DATE_SUFFIX}", entry.name
        )
        try:
            return datetime.strptime(match[1], "%Y_%m_%d").date() if match else None
        except ValueError:
            return None

    def _finished(self, folder: Folder, days: Days) -> dict[date, str]:
        names_by_date: dict[date, str] = {}
        for entry in folder.entries():
            day = self._date_of(entry)
            if day is None or day not in days:
                continue
            if (
                folder.has(f"{entry.name}/{SUCCESS_MARKER}")
                if entry.is_folder
                else entry.size > 0
            ):
                if day in names_by_date:
                    raise ValueError(
                        f"{folder.path} holds two outputs for {day}: {names_by_date[day]}, {entry.name}"
                    )
                names_by_date[day] = entry.name
        return names_by_date

    def dates(
        self, spark: SparkSession, path: str, days: Days = ALL_DATES
    ) -> list[date]:
        """Return the selected dates that have a complete output."""
        return sorted(self._finished(Folder(spark, path), days))

    def withdraw(self, spark: SparkSession, path: str, days: Days) -> None:
        """Remove stale outputs for dates that no longer have input on a rerun."""
        folder = Folder(spark, path)
        for name in self._finished(folder, days).values():
            folder.retire(name)

    def read(self, spark: SparkSession, path: str, days: Days = ALL_DATES) -> DataFrame:
        """Read the selected dates with ``obs_date`` as the first column, skipping unrelated files and missing dates."""
        folder = Folder(spark, path)
        if not folder.has():
            raise FileNotFoundError(f"There is no folder {path}")
        files = [folder / name for name in self._finished(folder, days).values()]
        df = (
            csv_reader(spark)
            .schema(self.schema)
            .options(enforceSchema=False, mode="FAILFAST")
            .csv(files)
        )
        date_suffix = F.regexp_extract(
            "_metadata.file_path", f"{_DATE_SUFFIX}(/[^/]+)?$", 1
        )
        return df.select(
            F.replace(date_suffix, F.lit("_"), F.lit("-"))
            .cast("date")
            .alias("obs_date"),
            "*",
        )

    def select(
        self, spark: SparkSession, path: str, days: Days
    ) -> tuple[DataFrame, list[date]]:
        """Return a job's input rows and available dates. Missing dates are logged and skipped."""
        available_dates = self.dates(spark, path, days)
        days.log_missing(available_dates, f"files in {path}")
        return self.read(spark, path, days), available_dates
