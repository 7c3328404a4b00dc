"""Selection of the observation dates that a job processes."""

from __future__ import annotations

import calendar
import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)


def _parse_date(day: date | str) -> date:
    return date.fromisoformat(day) if isinstance(day, str) else day


@dataclass(frozen=True)
class Days:
    """An explicit set of dates, or all dates if ``named`` is None."""

    named: frozenset[date] | None = None

    @classmethod
    def of(cls, days: Iterable[date | str]) -> Days:
        """Create a selection from the given dates."""
        return cls(frozenset(map(_parse_date, days)))

    @classmethod
    def between(cls, start: date | str, end: date | str) -> Days:
        """Select the dates from ``start`` to ``end``, inclusive."""
        start_date = _parse_date(start)
        end_date = _parse_date(end)
        if end_date < start_date:
            raise ValueError(
                f"The range {start_date}..{end_date} ends before it starts"
            )
        return cls.of(
            start_date + offset * ONE_DAY
            for offset in range((end_date - start_date).days + 1)
        )

    @classmethod
    def month(cls, year_month: str) -> Days:
        """Select all dates in a month given as ``yyyy-mm``."""
        first_day = date.fromisoformat(f"{year_month}-01")
        return cls.between(
            first_day,
            first_day.replace(
                day=calendar.monthrange(first_day.year, first_day.month)[1]
            ),
        )

    @classmethod
    def parse(cls, text: str) -> Days:
        """Parse ``all``, or dates, months and ranges such as ``2020-03-19,2020-04,2020-05-01..2020-05-07``."""
        if text == "all":
            return cls()
        dates: set[date] = set()
        for item in map(str.strip, text.split(",")):
            start, _, end = item.partition("..")
            dates |= (
                cls.month(item)
                if item.count("-") == 1
                else cls.between(start, end or start)
            ).named
        return cls.of(dates)

    def __contains__(self, day: date) -> bool:
        return self.named is None or day in self.named

    def __and__(self, other: Days) -> Days:
        return (
            other
            if self.named is None
            else Days.of(day for day in self.named if day in other)
        )

    def __str__(self) -> str:
        if self.named is None:
            return "all"
        return (
            ",".join(
                str(start) if start == end else f"{start}..{end}"
                for start, end in self._spans()
            )
            or "none"
        )

    def _spans(self) -> list[tuple[date, date]]:
        starts = sorted(day for day in self.named if day - ONE_DAY not in self.named)
        ends = sorted(day for day in self.named if day + ONE_DAY not in self.named)
        return list(zip(starts, ends))

    def include(self, date_col: Column) -> Column:
        """Build a filter on ``date_col``, using range predicates to enable partition and row group pruning."""
        if self.named is None:
            return F.lit(True)
        predicate = F.lit(False)
        for start, end in self._spans():
            predicate = predicate | date_col.between(start, end)
        return predicate

    def absent_from(self, available: Iterable[date]) -> list[date]:
        """Return the selected dates missing from ``available``, or its gaps if all dates are selected."""
        available = set(available)
        if self.named is not None:
            return sorted(self.named - available)
        return (
            Days.between(min(available), max(available)).absent_from(available)
            if available
            else []
        )

    def left_empty(self, available: Collection[date]) -> Days:
        """Return the selection minus ``available``, or the other days in its months if all dates are selected."""
        if self.named is not None:
            return Days(self.named.difference(available))
        months = {day.isoformat()[:7] for day in available}
        return Days.of(
            day for month in months for day in Days.month(month).absent_from(available)
        )

    def log_missing(self, available: Collection[date], description: str) -> None:
        """Log a warning for selected dates with no data; ``description`` names the missing data."""
        if not available:
            log.warning("No %s for the dates %s", description, self)
        elif missing := self.absent_from(available):
            log.warning("No %s for %s", description, Days.of(missing))


ALL_DATES = Days()


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct ``obs_date`` values. With one row per calendar day, they are safe to collect."""
    dates = [row.obs_date for row in df.select("obs_date").distinct().collect()]
    if None in dates:
        raise ValueError("Some rows have no obs_date")
    return sorted(dates)
