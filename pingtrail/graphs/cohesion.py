"""Core numbers and local clustering coefficients for undirected graphs. Each edge must be listed only once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.graphs.edges import symmetrize_edges, with_endpoint_values
from pingtrail.operators.skew import repartition_for_compute
from pingtrail.sources.scratch import materialize


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, core``, where ``core`` is the largest k for which the node belongs to a k-core.

    Each node's estimate starts at its degree and is repeatedly replaced by the h-index of its neighbours' estimates,
    which converges to the core number (Montresor, De Pellegrini and Miorandi, 2013).
    """
    edges = materialize(edges)
    rank = F.row_number().over(Window.partitionBy("dst").orderBy(F.desc("core")))
    cores = materialize(_compute_degrees(edges).withColumn("core", F.col("degree")))
    previous_total = None
    # Estimates never increase, so an unchanged sum means that all of them have converged.
    while (total := cores.agg(F.sum("core")).first()[0]) != previous_total:
        messages = symmetrize_edges(edges).join(
            cores.select(F.col("node").alias("src"), "core"), "src"
        )
        messages_by_node = messages.withColumn(
            "support", F.least("core", rank)
        ).groupBy(F.col("dst").alias("node"))
        cores = materialize(
            messages_by_node.agg(
                F.count("*").alias("degree"), F.max("support").alias("core")
            )
        )
        previous_total = total
    return cores


def compute_clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, triangles, coefficient``. The coefficient is the fraction of adjacent neighbour pairs.

    Each edge is oriented towards its higher-degree endpoint. This bounds out-degree by roughly the square root of
    the edge count and avoids enumerating all neighbour pairs of a hub.
    """
    edges = materialize(edges)
    degrees = materialize(_compute_degrees(edges))
    edges_with_degrees = with_endpoint_values(
        symmetrize_edges(edges), degrees, "degree"
    )
    oriented_edges = materialize(
        edges_with_degrees.filter(
            F.expr("(src_degree, src) < (dst_degree, dst)")
        ).select("src", "dst")
    )
    out_neighbours = oriented_edges.groupBy(F.col("src").alias("node")).agg(
        F.collect_list("dst").alias("ahead")
    )
    common_neighbour = F.explode(F.array_intersect("src_ahead", "dst_ahead"))
    triangles = with_endpoint_values(
        repartition_for_compute(oriented_edges, "src"), out_neighbours, "ahead"
    ).withColumn("apex", common_neighbour)
    triangle_nodes = triangles.select(
        F.explode(F.array("src", "dst", "apex")).alias("node")
    )
    triangle_counts = degrees.join(
        triangle_nodes.groupBy("node").agg(F.count("*").alias("triangles")),
        "node",
        "left",
    ).fillna(0)
    coefficient = F.try_divide(
        2 * F.col("triangles"), F.col("degree") * (F.col("degree") - 1)
    )
    return triangle_counts.withColumn(
        "coefficient", F.coalesce(coefficient, F.lit(0.0))
    )
