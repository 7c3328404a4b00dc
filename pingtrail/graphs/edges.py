"""Transformations on edge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.skew import broadcast_if_small


def get_nodes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return edges.select(*by, F.explode(F.array("src", "dst")).alias("node")).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    return edges.unionByName(reverse_edges(edges))


def with_endpoint_values(
    edges: DataFrame,
    nodes: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join a column of ``nodes`` onto both endpoints of each edge, as ``src_<value_col>`` and ``dst_<value_col>``."""
    for endpoint in ("src", "dst"):
        endpoint_values = nodes.select(
            *by,
            F.col("node").alias(endpoint),
            F.col(value_col).alias(f"{endpoint}_{value_col}"),
        )
        edges = edges.join(endpoint_values, [*by, endpoint], how)
    return edges


def relabel_nodes(
    memberships: DataFrame, merges: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``node, <label_col>`` after applying ``merges``, which maps old labels (in ``node``) to new labels."""
    label_mapping = merges.select(
        *by, F.col("node").alias(label_col), F.col(label_col).alias("merged")
    )
    return memberships.join(label_mapping, [*by, label_col], "left").select(
        *by, "node", F.coalesce("merged", label_col).alias(label_col)
    )


def with_graph_total(
    edges: DataFrame, agg_expr: Column, by: Sequence[str]
) -> DataFrame:
    """Add an aliased aggregate over all edges of the same graph. ``edges`` is read twice."""
    totals = edges.groupBy(*by).agg(agg_expr)
    if by:
        return edges.join(broadcast_if_small(totals), list(by))
    return edges.withColumn(totals.columns[0], totals.scalar())
