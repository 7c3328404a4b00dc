"""Gravity model: flows increase with origin and destination population and decay with distance."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.geography import get_municipality_centres, with_distance
from pingtrail.operators.travel import EDGE_KEYS
from pingtrail.sources.scratch import materialize

log = logging.getLogger(__name__)


def _fit_least_squares(
    df: DataFrame, predictors: Sequence[Column], target: Column
) -> Column:
    """Fit OLS with an intercept from single-pass means and covariances, and return the fitted values.

    Handles constant or collinear predictors, which occur when there are very few rows.
    """
    variables = [*predictors, target]
    moments = df.agg(
        F.array(*map(F.avg, variables)),
        F.array(
            *itertools.starmap(F.covar_pop, itertools.product(predictors, variables))
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariances = covariances.reshape(len(predictors), len(variables))
    slopes = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[0]
    intercept = float(means[-1] - slopes @ means[:-1])
    log.info("Fitted constant %.4f and slopes %s", intercept, slopes.round(4))
    return sum(
        (predictor * float(slope) for predictor, slope in zip(predictors, slopes)),
        intercept,
    )


def fit_gravity_model(moves: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return the observed (``devices``) and fitted (``expected``) flow for each pair of municipalities.

    Fits a log-log regression on the pairs whose populations and distance are known and positive.
    """
    flows = moves.groupBy(*EDGE_KEYS).agg(F.count_distinct("caid").alias("devices"))
    populated_centres = get_municipality_centres(municipalities).filter(
        F.col("population") > 0
    )
    flows = materialize(with_distance(flows, populated_centres).filter(F.col("km") > 0))
    fitted = _fit_least_squares(
        flows,
        [F.log("start.population"), F.log("end.population"), F.log("km")],
        F.log("devices"),
    )
    return flows.select(*EDGE_KEYS, "devices", "km", F.exp(fitted).alias("expected"))
