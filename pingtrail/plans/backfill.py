"""Resumable backfills over long date ranges that skip completed dates and isolate failures."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.sources.csv_files import DailyCsv
from pingtrail.sources.days import Days
from pingtrail.sources.filesystem import Folder
from pingtrail.sources.pings import MissingColumnsError, PingSource
from pingtrail.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# An interrupted run loses at most this many days of work.
DAYS_PER_JOB = 31


@dataclass(frozen=True)
class RunReport:
    """The outcome of each date requested in a backfill run."""

    written: list[date]
    skipped: list[date]
    missing: list[date]
    failed: list[date]

    def __str__(self) -> str:
        return "; ".join(
            f"{outcome}: {Days.of(dates)}" for outcome, dates in vars(self).items()
        )


def _find_failing_dates(
    dates: Sequence[date], action: Callable[[Sequence[date]], None]
) -> list[date]:
    try:
        action(dates)
    except (PySparkException, Py4JJavaError, MissingColumnsError) as error:
        if len(dates) == 1:
            log.error(
                "Could not process %s: %s",
                dates[0],
                " ".join(str(error).splitlines()[:2]),
            )
            return list(dates)
        midpoint = len(dates) // 2
        return _find_failing_dates(dates[:midpoint], action) + _find_failing_dates(
            dates[midpoint:], action
        )
    return []


def run_with_failure_isolation(
    dates: Sequence[date], action: Callable[[Sequence[date]], None]
) -> list[date]:
    """Run ``action`` in batches of ``DAYS_PER_JOB`` dates, and return the dates that fail.

    A failed batch is bisected and retried until the failing dates are isolated, so they do not block the others.
    """
    batches = (
        dates[start : start + DAYS_PER_JOB]
        for start in range(0, len(dates), DAYS_PER_JOB)
    )
    return [day for batch in batches for day in _find_failing_dates(batch, action)]


def process_pending_dates(
    source: PingSource,
    completed: list[date],
    days: Days,
    write: Callable[[Sequence[date]], None],
) -> RunReport:
    """Call ``write`` on the selected dates that have input and are not in ``completed``."""
    pending = source.dates(days, but=set(completed))
    failed = run_with_failure_isolation(pending, write)
    report = RunReport(
        written=sorted(set(pending) - set(failed)),
        skipped=completed,
        missing=days.absent_from(completed + pending),
        failed=failed,
    )
    if report.missing:
        log.warning("No pings for %s", Days.of(report.missing))
    return report


def backfill(
    source: PingSource,
    transform: Callable[[DataFrame], DataFrame],
    sink: DailyCsv,
    output_path: str,
    days: Days,
) -> RunReport:
    """Write ``transform(pings)`` for the selected dates that have input but no completed output.

    A date fails if one of its files is unreadable or is missing a column that ``transform`` uses.
    """

    def write(dates: Sequence[date]) -> None:
        with scratch_scope(source.spark):
            sink.write(transform(source.read(Days.of(dates))), output_path, dates)

    Folder(source.spark, output_path).create()
    return process_pending_dates(
        source, sink.dates(source.spark, output_path, days), days, write
    )


def with_run_number(df: DataFrame, runs: Sequence[RunReport]) -> DataFrame:
    """Add ``run``, the 1-based index of the last run that wrote the row's date."""
    run_numbers = [
        F.when(Days.of(run.written).include(F.col("obs_date")), run_number)
        for run_number, run in enumerate(runs, 1)
    ]
    return df.withColumn("run", F.coalesce(*reversed(run_numbers)))
