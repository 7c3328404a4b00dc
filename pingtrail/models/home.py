"""Prediction of each device's home municipality, trained on survey labels."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import highest_scoring, share_of_group_total
from pingtrail.functions.clock import DAY, is_between_hours, is_weekend
from pingtrail.functions.zones import MUNICIPALITY
from pingtrail.operators.behaviour import WORKING_HOURS
from pingtrail.operators.homes import SHORT_NIGHT_END_HOUR
from pingtrail.operators.prepare import DEVICE_DAY, get_located_pings
from pingtrail.sources.scratch import materialize

# From 20:00 to midnight.
EVENING_HOURS = (20, 24)
FEATURES = [
    "pings",
    "days",
    "nights",
    "evenings",
    "workdays",
    "weekends",
    "day_starts",
    "day_ends",
]
# Lower bound on the weight of the ping share. All other weights have a standard normal prior.
PING_WEIGHT = 6.0
MAX_WEIGHT = 30.0


class HomePredictions(NamedTuple):
    """Per-device predictions (``caid, predicted_mun, confidence``) and metrics on the held-out devices."""

    homes: DataFrame
    held_out_devices: int
    held_out_accuracy: float | None


def build_candidate_features(pings: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` per device and visited ``zone``, each as a share of the device's total."""
    daily = get_located_pings(pings, MUNICIPALITY).groupBy(*DEVICE_DAY, "zone")
    daily = daily.agg(
        F.count("*").alias("pings"),
        F.bool_or(is_between_hours(0, SHORT_NIGHT_END_HOUR)).alias("nights"),
        F.bool_or(is_between_hours(*EVENING_HOURS)).alias("evenings"),
        F.bool_or(is_between_hours(*WORKING_HOURS) & ~is_weekend()).alias("workdays"),
        F.min("utc_timestamp").alias("first_ts"),
        F.max("utc_timestamp").alias("last_ts"),
    )
    device_day_window = Window.partitionBy(*DEVICE_DAY)
    daily = daily.withColumns(
        {
            "days": F.lit(True),
            "weekends": is_weekend(),
            "day_starts": F.col("first_ts")
            == F.min("first_ts").over(device_day_window),
            "day_ends": F.col("last_ts") == F.max("last_ts").over(device_day_window),
        }
    )
    totals = daily.groupBy("caid", "zone").agg(
        F.sum("pings").alias("pings"),
        *(F.count_if(name).alias(name) for name in FEATURES[1:]),
    )
    return totals.withColumns(
        {
            name: F.coalesce(share_of_group_total(name, "caid"), F.lit(0.0))
            for name in FEATURES
        }
    )


def get_survey_labels(survey: DataFrame, cutoff: date) -> DataFrame:
    """Return each device's latest ``declared_mun``, flagged ``held_out`` if answered on or after ``cutoff`` (UTC)."""
    responses_by_device = survey.dropna(subset=["caid", "declared_mun"]).groupBy("caid")
    latest = responses_by_device.agg(
        F.max(F.struct("answered_at", "response_id", "declared_mun")).alias("answer")
    )
    is_held_out = (
        F.unix_seconds("answer.answered_at")
        >= F.unix_date(F.lit(cutoff)).cast("long") * DAY
    )
    return latest.select("caid", "answer.declared_mun", is_held_out.alias("held_out"))


def _fit_weights(train_df: DataFrame) -> list[float]:
    """Fit pairwise ranking weights for the ``FEATURES`` to rank each declared home above the device's other zones."""
    is_home = F.col("zone") == F.col("declared_mun")
    pairs = (
        train_df.filter(is_home)
        .alias("home")
        .join(train_df.filter(~is_home).alias("rival"), "caid")
    )
    feature_diffs = pairs.selectExpr(
        *(f"home.{name} - rival.{name} AS {name}" for name in FEATURES)
    )
    # Add a synthetic pair (a zone with all pings vs. one with none) so the training set is never empty.
    feature_diffs = feature_diffs.union(
        train_df.sparkSession.range(1).select(
            *(F.lit(float(name == "pings")) for name in FEATURES)
        )
    )
    labelled_diffs = feature_diffs.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    signed_diffs = materialize(
        labelled_diffs.withColumns(
            {name: F.col(name) * (2 * F.col("label") - 1) for name in FEATURES}
        )
    )
    lower_bounds = [
        PING_WEIGHT if name == "pings" else -MAX_WEIGHT for name in FEATURES
    ]
    estimator = LogisticRegression(
        regParam=2 / signed_diffs.count(),
        tol=1e-4,
        fitIntercept=False,
        standardization=False,
        lowerBoundsOnCoefficients=DenseMatrix(1, len(FEATURES), lower_bounds),
        upperBoundsOnCoefficients=DenseMatrix(
            1, len(FEATURES), [MAX_WEIGHT] * len(FEATURES)
        ),
    )
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        signed_diffs
    )
    return estimator.fit(vectors).coefficients.toArray().tolist()


def predict_homes(pings: DataFrame, survey: DataFrame, cutoff: date) -> HomePredictions:
    """Predict homes with a logistic ranking model fitted on labels before ``cutoff`` and evaluated on the rest.

    The municipality with the most pings is a strong baseline, so the model is regularized towards it and deviates
    only as far as the labels support. The ``confidence`` is discounted by the rate at which training devices were
    never observed in their declared home municipality.
    """
    candidates = materialize(build_candidate_features(pings))
    labels = get_survey_labels(survey, cutoff)
    train_df = materialize(candidates.join(labels.filter(~F.col("held_out")), "caid"))
    odds = F.exp(
        sum(
            F.col(name) * weight
            for name, weight in zip(FEATURES, _fit_weights(train_df))
        )
    )
    num_seen_at_home, num_train_devices = train_df.selectExpr(
        "count_if(zone = declared_mun)", "count(DISTINCT caid)"
    ).first()
    prediction = highest_scoring("zone", odds)
    confidence = (
        F.max(odds) / F.sum(odds) * (num_seen_at_home + 1) / (num_train_devices + 2)
    )
    homes = materialize(
        candidates.groupBy("caid").agg(
            prediction.alias("predicted_mun"), confidence.alias("confidence")
        )
    )

    is_correct = (F.col("predicted_mun") == F.col("declared_mun")).cast("double")
    num_held_out, accuracy = (
        homes.join(labels.filter("held_out"), "caid")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    return HomePredictions(homes, num_held_out, accuracy)
