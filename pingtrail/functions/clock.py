"""Date and time expressions over ``utc_timestamp`` (Unix seconds) and ``obs_date``.

All expressions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
UTC = "UTC"


def local_hour_to_timestamp(hour: int, time_zone: str = UTC) -> Column:
    """Return the Unix timestamp of ``hour`` in ``time_zone`` on the row's ``obs_date``.

    Hours are wall-clock time, so a night that spans the start of daylight saving time is shorter.
    """
    local_seconds = F.unix_date("obs_date").cast("long") * DAY + hour * HOUR
    if time_zone == UTC:
        return local_seconds
    return F.unix_seconds(
        F.to_utc_timestamp(F.timestamp_seconds(local_seconds), time_zone)
    )


def is_between_hours(start_hour: int, end_hour: int, time_zone: str = UTC) -> Column:
    """Check whether the ping is between ``start_hour`` (inclusive) and ``end_hour`` (exclusive) on its ``obs_date``."""
    timestamp = F.col("utc_timestamp")
    return (timestamp >= local_hour_to_timestamp(start_hour, time_zone)) & (
        timestamp < local_hour_to_timestamp(end_hour, time_zone)
    )


def is_within_obs_date() -> Column:
    """Check whether the ping's timestamp falls on its ``obs_date`` in UTC."""
    return is_between_hours(0, 24)


def floor_timestamp(seconds: int, timestamp_col: str = "utc_timestamp") -> Column:
    """Round the timestamp down to a multiple of ``seconds``. Also correct for timestamps before 1970."""
    return F.col(timestamp_col) - F.pmod(timestamp_col, F.lit(seconds))


def utc_hour(timestamp_col: str = "utc_timestamp") -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (F.pmod(timestamp_col, F.lit(DAY)) / HOUR).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a Unix timestamp."""
    return F.date_from_unix_date(F.floor(timestamp / DAY).cast("int"))


def is_weekend() -> Column:
    """Check whether ``obs_date`` is a Saturday or a Sunday."""
    return F.weekday("obs_date") >= 5


def date_parts(date_col: str = "obs_date") -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` as zero-padded strings, as used in partition paths."""
    return {
        "year": F.lpad(F.year(date_col).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date_col).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(date_col).cast("string"), 2, "0"),
    }


def date_from_parts() -> Column:
    """Build a date from the ``year``, ``month`` and ``day`` string columns."""
    return F.make_date(*(F.col(part).cast("int") for part in ("year", "month", "day")))


def month_label(date_col: str = "obs_date") -> Column:
    """Format the date as ``yyyy-MM``."""
    parts = date_parts(date_col)
    return F.concat_ws("-", parts["year"], parts["month"])
