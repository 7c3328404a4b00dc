"""Jobs that publish, compare, backfill and restate the daily counts of resident devices."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtrail.functions.clock import UTC
from pingtrail.functions.zones import (
    BARE_MUNICIPALITY,
    MUNICIPALITY,
    UNDERSCORE_MUNICIPALITY,
    Zoning,
)
from pingtrail.operators import counts
from pingtrail.operators.homes import (
    LONG_NIGHT_END_HOUR,
    SHORT_NIGHT_END_HOUR,
    infer_first_ping_homes,
    hybrid_homes,
    night_homes,
)
from pingtrail.plans.backfill import RunReport, backfill, run_with_failure_isolation
from pingtrail.sources.csv_files import DailyCsv, csv_reader, write_single_csv
from pingtrail.sources.days import ALL_DATES, Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.pings import Locations, PingSource
from pingtrail.sources.scratch import materialize


@dataclass(frozen=True)
class CountMethod:
    """A home inference method, with the file prefix for its counts and an optional legacy prefix."""

    prefix: str
    zoning: Zoning = MUNICIPALITY
    night_end: int | None = None
    first_ping: bool = True
    skip_unlocated: bool = True
    former_prefix: str | None = None

    @property
    def files(self) -> DailyCsv:
        """The daily count files."""
        return DailyCsv(
            self.prefix,
            f"{self.zoning.column} string, num_dispositivos bigint",
            "num_dispositivos",
        )

    def files_in(self, spark: SparkSession, path: str) -> DailyCsv:
        """Ensure this method's marker file exists in ``path`` and return its count files there.

        Files with the legacy prefix are included, unless the method that now uses that prefix also writes there.
        """
        folder = Folder(spark, path)
        if not folder.has(f"_holds_{self.prefix}"):
            folder.write_text(f"_holds_{self.prefix}")
        if self.former_prefix is None or folder.has(f"_holds_{self.former_prefix}"):
            return self.files
        legacy_dates = replace(self.files, prefix=self.former_prefix).dates(spark, path)
        if self.files.dates(spark, path, Days.of(legacy_dates)):
            return self.files
        return replace(self.files, reads=f"{self.prefix}|{self.former_prefix}")

    def count(self, pings: DataFrame, time_zone: str = UTC) -> DataFrame:
        """Count devices by date and home zone."""
        if self.night_end is None:
            homes_df = infer_first_ping_homes(pings, self.zoning, self.skip_unlocated)
        else:
            infer_homes = hybrid_homes if self.first_ping else night_homes
            homes_df = infer_homes(pings, self.zoning, self.night_end, time_zone)
        return counts.count_homes(homes_df, self.zoning.column)


COUNT_METHODS = {
    "hybrid": CountMethod("conteo_home", night_end=SHORT_NIGHT_END_HOUR),
    "hybrid_00_08": CountMethod(
        "conteo_home_hibrido_00_08", night_end=LONG_NIGHT_END_HOUR
    ),
    "night_00_05": CountMethod(
        "conteo_home_00_05",
        night_end=SHORT_NIGHT_END_HOUR,
        first_ping=False,
        former_prefix="conteo_home_00_08",
    ),
    "night_00_08": CountMethod(
        "conteo_home_00_08", night_end=LONG_NIGHT_END_HOUR, first_ping=False
    ),
    "first_ping": CountMethod("conteo_home_primer_ping"),
    "first_ping_underscore": CountMethod(
        "dispositivos_municipio", UNDERSCORE_MUNICIPALITY
    ),
    "first_ping_bare": CountMethod(
        "DispositivosPorMunicipio", BARE_MUNICIPALITY, skip_unlocated=False
    ),
}

# The folder identifies the method, because legacy files for the 05:00 window use the 08:00 prefix.
_ANY_COUNTS = replace(COUNT_METHODS["hybrid"].files, reads="conteo_home.*")

COMBINED_COUNTS = DailyCsv(
    "conteo_combinado",
    "cve_mun_full string, num_dispositivos_home_00_08 bigint, num_dispositivos_home_00_05 bigint, "
    "num_dispositivos_home_primero bigint",
    ranked_by="num_dispositivos_home_00_08",
)
POPULATION_SHIFT = DailyCsv(
    "cambio_poblacion",
    "cve_mun_full string, num_dispositivos bigint, expected double, ratio double",
    ranked_by="num_dispositivos",
)
ACTIVATION_SCHEMA = f"fecha date, {counts.EARLY} bigint, {counts.LATE} bigint"


def count_residents(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    method: str = "hybrid",
    time_zone: str = UTC,
) -> DataFrame:
    """Write resident device counts by municipality, one CSV file per date, sorted by descending count."""
    count_method = COUNT_METHODS[method]
    pings_df, dates = PingSource(spark, pings).select(days)
    return count_method.files_in(spark, output).publish(
        count_method.count(pings_df, time_zone), output, dates
    )


def backfill_counts(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    method: str = "hybrid",
    time_zone: str = UTC,
) -> RunReport:
    """Backfill resident counts for dates without a count file, continuing past missing or failed dates."""
    count_method = COUNT_METHODS[method]
    source = PingSource(spark, pings)
    files = count_method.files_in(spark, output)
    return backfill(
        source,
        lambda pings_df: count_method.count(pings_df, time_zone),
        files,
        output,
        days,
    )


def report_population_shift(
    spark: SparkSession,
    pings: Locations,
    night_00_05: str,
    output: str,
    baseline: Days,
    days: Days = ALL_DATES,
    time_zone: str = UTC,
) -> DataFrame:
    """Write each municipality's change in night-time residents relative to a baseline, one CSV file per date.

    The report covers the selected dates, by default all dates after the baseline. It uses the 05:00 count files:
    existing files are reused unchanged, and pings are read only to backfill the remaining dates.
    """
    if not baseline.named:
        raise ValueError("The baseline must name its dates")
    files = COUNT_METHODS["night_00_05"].files_in(spark, night_00_05)
    if days == ALL_DATES:
        counted_dates = files.dates(spark, night_00_05)
        available_dates = counted_dates + PingSource(spark, pings).dates(
            but=set(counted_dates)
        )
        days = Days.of(
            day
            for day in available_dates + days.absent_from(available_dates)
            if day > max(baseline.named)
        )
    backfill_counts(
        spark,
        pings,
        night_00_05,
        Days(baseline.named | days.named),
        "night_00_05",
        time_zone,
    )
    shift_df = counts.compute_population_shift(
        files.read(spark, night_00_05, days), files.read(spark, night_00_05, baseline)
    )
    dates = files.dates(spark, night_00_05, days)
    return POPULATION_SHIFT.publish(shift_df, output, dates)


def restate_counts(
    spark: SparkSession,
    pings: Locations,
    late: Locations,
    output: str,
    method: str = "first_ping",
    time_zone: str = UTC,
) -> DataFrame:
    """Recompute and overwrite the count files for dates with late-arriving pings, and return the changed counts."""
    count_method = COUNT_METHODS[method]
    late_source = PingSource(spark, late)
    dates = late_source.dates()
    files = count_method.files_in(spark, output)
    affected_dates = Days.of(dates)
    old_counts_df = materialize(files.read(spark, output, affected_dates))
    pings_df = (
        PingSource(spark, pings).read(affected_dates).unionByName(late_source.read())
    )
    new_counts_df = files.publish(
        count_method.count(pings_df, time_zone), output, dates
    )
    return counts.find_changed_counts(
        old_counts_df, new_counts_df, count_method.zoning.column
    )


def compare_counts(
    spark: SparkSession,
    night_00_08: str,
    night_00_05: str,
    first_ping: str,
    output: str,
    days: Days = ALL_DATES,
) -> DataFrame:
    """Merge three methods' count files into one side-by-side file for each date of the 08:00 method."""
    base_df, dates = _ANY_COUNTS.select(spark, night_00_08, days)
    counts_by_method = {
        "home_00_08": base_df,
        "home_00_05": _ANY_COUNTS.read(spark, night_00_05, days),
        "home_primero": _ANY_COUNTS.read(spark, first_ping, days),
    }
    return COMBINED_COUNTS.publish(
        counts.compare_methods(counts_by_method, "home_00_08"), output, dates
    )


def summarize_activation(
    spark: SparkSession,
    pings: Locations,
    output: str,
    days: Days = ALL_DATES,
    time_zone: str = UTC,
) -> DataFrame:
    """Write one CSV file with daily counts of devices first seen before and after 08:00.

    Missing and unreadable dates are logged and skipped.
    """
    source, summaries = PingSource(spark, pings), []

    def summarize_batch(batch_dates: Sequence[date]) -> DataFrame:
        return counts.count_activations_by_day(
            counts.get_first_activations(source.read(Days.of(batch_dates)), time_zone)
        )

    dates = source.dates(days)
    days.log_missing(dates, "pings")
    failed_dates = run_with_failure_isolation(
        dates,
        lambda batch_dates: summaries.append(materialize(summarize_batch(batch_dates))),
    )
    if failed_dates and not summaries:
        raise OSError(f"None of the dates {Days.of(dates)} could be read")
    write_single_csv(
        functools.reduce(DataFrame.unionByName, summaries or [summarize_batch([])]),
        output,
        ["fecha"],
    )
    return csv_reader(spark).schema(ACTIVATION_SCHEMA).csv(output)
