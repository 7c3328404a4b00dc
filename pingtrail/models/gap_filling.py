"""Imputation of a device's location for hours with no pings.

Four predictors can each propose a tract for an hour. Their accuracy is estimated on the observed hours: each
predictor is computed without using the hour itself, then scored against the observed tract.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import highest_scoring
from pingtrail.functions.clock import is_within_obs_date, utc_hour
from pingtrail.functions.zones import TRACT
from pingtrail.operators.behaviour import WORKING_HOURS
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings
from pingtrail.operators.skew import repartition_for_compute
from pingtrail.sources.scratch import materialize

_WITHIN_DAY_WINDOW = "IGNORE NULLS OVER (PARTITION BY caid, obs_date ORDER BY utc_hour)"
_ACROSS_DAYS_WINDOW = (
    "IGNORE NULLS OVER (PARTITION BY caid, utc_hour ORDER BY obs_date)"
)

# The previous and next observed tract, both within the day and across dates at the same hour.
PREDICTORS = {
    "hour_before": f"lag(seen) {_WITHIN_DAY_WINDOW}",
    "hour_after": f"lead(seen) {_WITHIN_DAY_WINDOW}",
    "date_before": f"lag(seen) {_ACROSS_DAYS_WINDOW}",
    "date_after": f"lead(seen) {_ACROSS_DAYS_WINDOW}",
}


def _build_hourly_grid(pings: DataFrame) -> DataFrame:
    """Build 24 hourly rows per observed device-day; ``seen`` is the tract with the most pings in that hour."""
    hour = utc_hour().alias("utc_hour")
    ping_counts = (
        get_located_pings(pings, TRACT)
        .filter(is_within_obs_date())
        .groupBy(*DEVICE_DAY, hour, "zone")
        .count()
    )
    observed = ping_counts.groupBy(*DEVICE_DAY, "utc_hour").agg(
        highest_scoring("zone", F.col("count")).alias("seen")
    )
    tract_by_hour = F.map_from_entries(F.collect_list(F.struct("utc_hour", "seen")))
    device_days = (
        repartition_for_compute(observed, "caid")
        .groupBy(*DEVICE_DAY)
        .agg(tract_by_hour.alias("by_hour"))
    )
    grid = device_days.withColumn(
        "utc_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    return grid.select(
        *DEVICE_DAY, "utc_hour", F.try_element_at("by_hour", "utc_hour").alias("seen")
    )


def _context_code() -> Column:
    """Encode predictor availability, pairwise agreement, gap lengths and time of day as a 15-bit mask."""
    flags = [F.col(predictor).isNull() for predictor in PREDICTORS]
    flags += [
        F.col(left).eqNullSafe(F.col(right))
        for left, right in itertools.combinations(PREDICTORS, 2)
    ]
    flags += [F.col(gap) <= hours for gap in ("since", "until") for hours in (1, 3)]
    flags.append(
        (F.col("utc_hour") >= WORKING_HOURS[0]) & (F.col("utc_hour") < WORKING_HOURS[1])
    )
    return sum(F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags))


def _smoothed_hit_rate(clue: str) -> Column:
    """Return a predictor's Laplace-smoothed hit rate, which is 0.5 when there are no observations."""
    return ((F.count_if(F.col(clue) == F.col("seen")) + 1) / (F.count("*") + 2)).alias(
        f"{clue}_rate"
    )


def _imputation_candidate(source_col: str, basis: str, confidence: Column) -> Column:
    candidate = F.struct(
        confidence.alias("confidence"),
        F.lit(basis).alias("basis"),
        F.col(source_col).alias("cvegeo"),
    )
    return F.when(F.col(source_col).isNotNull(), candidate)


def fill_gaps(pings: DataFrame) -> DataFrame:
    """Return an observed or imputed tract for all 24 hours of each device-day with a located ping.

    Columns: ``obs_date, caid, utc_hour, cvegeo, basis, confidence``. ``basis`` is ``observed`` or the selected
    predictor, and ``confidence`` is that predictor's hit rate on observed hours with the same context code.
    """
    grid = _build_hourly_grid(pings).withColumn(
        "seen_hour", F.when(F.col("seen").isNotNull(), F.col("utc_hour"))
    )
    gap_exprs = {
        "since": f"utc_hour - lag(seen_hour) {_WITHIN_DAY_WINDOW}",
        "until": f"lead(seen_hour) {_WITHIN_DAY_WINDOW} - utc_hour",
    }
    grid = grid.withColumns(
        {name: F.expr(sql) for name, sql in (gap_exprs | PREDICTORS).items()}
    )
    grid = materialize(
        grid.select(
            *DEVICE_DAY,
            "utc_hour",
            "seen",
            *PREDICTORS,
            _context_code().alias("situation"),
        )
    )

    hit_rates = (
        grid.filter(F.col("seen").isNotNull())
        .groupBy("situation")
        .agg(*map(_smoothed_hit_rate, PREDICTORS))
    )
    candidates = [
        _imputation_candidate(
            predictor, predictor, F.coalesce(f"{predictor}_rate", F.lit(0.5))
        )
        for predictor in PREDICTORS
    ]
    best_candidate = F.greatest(
        _imputation_candidate("seen", "observed", F.lit(1.0)), *candidates
    )
    imputed = grid.join(F.broadcast(hit_rates), "situation", "left").withColumn(
        "choice", best_candidate
    )
    return imputed.select(
        "obs_date",
        "caid",
        "utc_hour",
        "choice.cvegeo",
        "choice.basis",
        "choice.confidence",
    )
