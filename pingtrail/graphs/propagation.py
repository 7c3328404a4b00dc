"""Pregel-style minimum propagation, used to compute labels, distances and arrival times."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.skew import fits_broadcast
from pingtrail.sources.scratch import IterationCheckpointer

# Run several hops in one Spark plan to amortize the cost of checkpointing.
HOPS_PER_ITERATION = 4


def propagate_min_values(
    values: DataFrame,
    edges: DataFrame,
    message: Column,
    by: Sequence[str] = (),
    prune: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    shortcuts: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Propagate the minimum ``value`` (null if unset) to each ``node`` along materialized ``edges`` until convergence.

    ``message`` computes the candidate value for an edge's ``dst`` from the edge's columns and the ``value`` of its
    ``src``. It is sent only when that value has just changed. Between iterations, ``prune(edges, values)`` may drop
    edges that are no longer needed, and ``shortcuts(values)`` may supply extra edges for the next iteration.
    """
    value_checkpointer = IterationCheckpointer()
    edge_checkpointer = IterationCheckpointer()
    values = value_checkpointer.keep(
        values.withColumn("changed", F.col("value").isNotNull())
    )
    can_broadcast = fits_broadcast(values)
    is_self_loop = F.col("src") == F.col("dst")
    while True:
        # A self-loop on each node carries its value over to the next hop.
        extra_edges = values.select(
            *by, F.col("node").alias("src"), F.col("node").alias("dst")
        )
        if shortcuts:
            extra_edges = extra_edges.unionByName(shortcuts(values))
        all_edges = edges.unionByName(
            extra_edges.withColumn("standing", F.lit(True)), allowMissingColumns=True
        )
        for _ in range(HOPS_PER_ITERATION):
            src_values = values.withColumnRenamed("node", "src")
            active_edges = all_edges.join(
                F.broadcast(src_values) if can_broadcast else src_values, [*by, "src"]
            ).filter("changed OR standing")
            min_value = F.min(F.when(is_self_loop, F.col("value")).otherwise(message))
            prev_value = F.min(F.when(is_self_loop, F.col("value")))
            values = active_edges.groupBy(F.col("dst").alias("node"), *by).agg(
                min_value.alias("value"),
                (~min_value.eqNullSafe(prev_value)).alias("changed"),
            )
        values = value_checkpointer.keep(values)
        if values.filter("changed").isEmpty():
            edge_checkpointer.clear()
            return values.drop("changed")
        if prune:
            edges = edge_checkpointer.keep(prune(edges, values))
