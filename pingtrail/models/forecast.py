"""Forecasting of daily device outflow per zone."""

from __future__ import annotations

import statistics
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pingtrail.functions.clock import is_weekend
from pingtrail.sources.scratch import materialize


def _weekly_seasonality(daily_totals: list[Row]) -> Column:
    """Return a date's seasonal factor relative to a weekday, estimated from daily totals across all zones."""
    weekdays, weekends = (
        [row.leavers for row in daily_totals if row.weekend == weekend_flag]
        for weekend_flag in (False, True)
    )
    ratio = (
        statistics.median(weekends) / statistics.median(weekdays)
        if weekdays and weekends
        else 1.0
    )
    return F.when(is_weekend(), ratio).otherwise(1.0)


def forecast_outflow(
    outflow: DataFrame, start_date: date, horizon: int = 5, history_days: int = 7
) -> DataFrame:
    """Return ``obs_date, zone, actual, forecast`` for ``horizon`` days, fitted on zone outflow before ``start_date``.

    A zone's level is its median deseasonalized outflow over the last ``history_days`` dates with data. The median is
    robust to feed outages, and the short lookback adapts within days to a level shift such as a lockdown.
    """
    outflow = materialize(
        outflow.filter(F.col("leavers") > 0).select("obs_date", "zone", "leavers")
    )
    past_outflow = outflow.filter(F.col("obs_date") < start_date)
    daily_totals = past_outflow.groupBy("obs_date", is_weekend().alias("weekend")).agg(
        F.sum("leavers").alias("leavers")
    )
    recent_totals = daily_totals.orderBy(F.desc("obs_date")).take(history_days)
    seasonality = _weekly_seasonality(recent_totals)

    def build_daily_series(zones: DataFrame, dates: list[date]) -> DataFrame:
        date_spine = zones.withColumn(
            "obs_date", F.explode(F.lit(dates).cast("array<date>"))
        )
        return date_spine.join(outflow, ["obs_date", "zone"], "left").fillna(
            {"leavers": 0}
        )

    history = build_daily_series(
        past_outflow.select("zone").distinct(), [row.obs_date for row in recent_totals]
    )
    levels = history.groupBy("zone").agg(
        F.median(F.col("leavers") / seasonality).alias("level")
    )
    future = build_daily_series(
        levels, [start_date + timedelta(days=offset) for offset in range(horizon)]
    )
    forecast = F.col("level") * seasonality
    return future.select(
        "obs_date", "zone", F.col("leavers").alias("actual"), forecast.alias("forecast")
    )
