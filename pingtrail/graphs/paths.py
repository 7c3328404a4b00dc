"""Effective distances and earliest arrival times from the node with the most outbound traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import share_of_group_total
from pingtrail.functions.clock import DAY, floor_timestamp
from pingtrail.graphs.edges import get_nodes
from pingtrail.graphs.propagation import propagate_min_values
from pingtrail.operators.skew import join_lookup
from pingtrail.sources.scratch import materialize


def _find_busiest_origin(edges: DataFrame, traffic: Column) -> Column:
    busiest = (
        edges.groupBy("src")
        .agg(traffic.alias("traffic"))
        .orderBy(F.desc("traffic"), "src")
        .first()
    )
    return F.lit(busiest.src if busiest else None).cast("string")


def compute_effective_distance(edges: DataFrame) -> DataFrame:
    """Return ``node, source, distance`` from the node with the highest outbound weight; null distance if unreachable.

    An edge has length ``1 - ln(p)``, where ``p`` is its share of its origin's outbound weight. Outbreaks tend to
    arrive in order of this distance (Brockmann and Helbing, Science 342, 2013).
    """
    edges = materialize(
        edges.withColumn("length", 1 - F.log(share_of_group_total("weight", "src")))
    )
    source = _find_busiest_origin(edges, F.sum("weight"))
    initial = get_nodes(edges).withColumn("value", F.when(F.col("node") == source, 0.0))
    distances = propagate_min_values(initial, edges, F.col("value") + F.col("length"))
    return distances.select(
        "node", source.alias("source"), F.col("value").alias("distance")
    )


def flag_dominated_departures(trips: DataFrame) -> DataFrame:
    """Return one row per edge and departure time, with its count of ``trips`` and their earliest ``arrived_ts``.

    ``beaten`` flags a dominated departure: a later one on the same edge and day arrives no later, so no path needs it.
    """
    departures = trips.groupBy("src", "dst", "left_ts").agg(
        F.min("arrived_ts").alias("arrived_ts"), F.count("*").alias("trips")
    )
    latest_first = Window.partitionBy(
        "src", "dst", floor_timestamp(DAY, "left_ts")
    ).orderBy(F.desc("left_ts"))
    best_alternative_ts = F.min("arrived_ts").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return departures.withColumn(
        "beaten", F.coalesce(best_alternative_ts <= F.col("arrived_ts"), F.lit(False))
    )


def compute_earliest_arrival(trips: DataFrame, start_ts: int) -> DataFrame:
    """Return ``node, reached_ts`` over time-respecting paths of ``src, dst, left_ts, arrived_ts`` trips.

    Paths start at ``start_ts`` from the node with the most outbound trips. A trip can be taken once its origin has
    been reached. ``reached_ts`` is null for unreachable nodes.
    """

    def prune_edges(active_edges: DataFrame, arrivals: DataFrame) -> DataFrame:
        joined = join_lookup(
            active_edges, arrivals.select(F.col("node").alias("dst"), "value"), ["dst"]
        )
        return joined.filter(
            F.col("value").isNull() | (F.col("arrived_ts") < F.col("value"))
        ).drop("value")

    departures = materialize(flag_dominated_departures(trips))
    source = _find_busiest_origin(departures, F.sum("trips"))
    edges = departures.filter(~F.col("beaten")).drop("beaten", "trips")
    initial = get_nodes(edges).withColumn(
        "value", F.when(F.col("node") == source, F.lit(start_ts).cast("long"))
    )
    message = F.when(F.col("value") <= F.col("left_ts"), F.col("arrived_ts"))
    arrivals = propagate_min_values(
        initial, edges.filter(F.col("left_ts") >= start_ts), message, prune=prune_edges
    )
    return arrivals.withColumnRenamed("value", "reached_ts")
