"""Prediction of a device's next zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import highest_scoring, share_of_group_total
from pingtrail.operators.skew import join_lookup
from pingtrail.operators.travel import EDGE_KEYS
from pingtrail.sources.scratch import materialize

# Weight of a reverse transition relative to a forward one, since people tend to make return trips.
RETURN_WEIGHT = 0.5
# Strength of the population prior, as a pseudocount of the device's own moves.
POPULATION_WEIGHT = 1.0


def predict_next_zone(moves: DataFrame, cutoff: date) -> DataFrame:
    """Return ``caid, origen, predicted, probability`` for each zone that a device leaves on or after ``cutoff``.

    Uses a Markov model trained only on dates before ``cutoff``: the device's transitions to and from the zone, smoothed
    towards the population's transition probabilities. Zones with no departures before ``cutoff`` get no prediction.
    """
    prediction_keys = ["caid", "origen"]
    is_history = (F.col("obs_date") < cutoff).alias("is_history")
    transition_counts = materialize(
        moves.groupBy("caid", *EDGE_KEYS, is_history).count()
    )
    history = transition_counts.filter("is_history")
    prior = history.groupBy(*EDGE_KEYS).agg(F.sum("count").alias("count"))
    prior = materialize(
        prior.select(
            *EDGE_KEYS, share_of_group_total("count", "origen").alias("crowd_share")
        )
    )
    top_destinations = prior.groupBy("origen").agg(
        highest_scoring("destino", F.col("crowd_share")).alias("destino")
    )

    to_predict = join_lookup(
        transition_counts.filter(~F.col("is_history")).select(*prediction_keys),
        top_destinations,
        ["origen"],
    )
    reverse_transitions = history.withColumns(
        {"origen": F.col("destino"), "destino": F.col("origen")}
    )
    weighted_counts = to_predict.withColumns({"own": F.lit(0.0), "asked": F.lit(True)})
    for transitions, weight in ((history, 1.0), (reverse_transitions, RETURN_WEIGHT)):
        weighted_counts = weighted_counts.unionByName(
            transitions.select(
                "caid", *EDGE_KEYS, (F.col("count") * weight).alias("own")
            ),
            True,
        )
    candidates = weighted_counts.groupBy("caid", *EDGE_KEYS).agg(
        F.sum("own").alias("own"), F.bool_or("asked").alias("asked")
    )
    candidates = join_lookup(materialize(candidates), prior, EDGE_KEYS, "left")

    smoothed_count = F.col("own") + POPULATION_WEIGHT * F.coalesce(
        "crowd_share", F.lit(0.0)
    )
    predictions = candidates.groupBy(*prediction_keys).agg(
        highest_scoring("destino", smoothed_count).alias("predicted"),
        (F.max(smoothed_count) / (F.sum("own") + POPULATION_WEIGHT)).alias(
            "probability"
        ),
        F.bool_or("asked").alias("asked"),
    )
    return predictions.filter("asked").drop("asked")
