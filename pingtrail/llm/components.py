"""Local and distributed connected components for graphs with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.sources.scratch import materialize


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its component, given undirected edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def _with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Add an ``above`` column holding the parent of the node in ``column``, or null if it has none."""
    return df.join(
        parents.select(F.col("node").alias(column), F.col("root").alias("above")),
        column,
        "left",
    )


def _replace_with_parent(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    return (
        _with_parent(df, column, parents)
        .withColumn(column, F.coalesce("above", column))
        .drop("above")
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a materialized forest directly at its root, using pointer jumping."""
    while True:
        with_grandparents = materialize(_with_parent(parents, "root", parents))
        if with_grandparents.filter(F.col("above").isNotNull()).isEmpty():
            return parents
        parents = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node in ``edges``, which must satisfy ``high > low``.

    A component's root is its smallest node. Each iteration hooks every node onto its smallest neighbour and contracts
    the resulting trees to their roots, so the iteration count is logarithmic. No component is ever collected into
    one task: minima use map-side aggregation, and all joins are plain joins of materialized tables, so adaptive
    query execution can split skewed partitions.
    """
    edges = materialize(edges.select("high", "low").distinct())
    roots = None
    while not edges.isEmpty():
        min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        parents = _compress_paths(materialize(min_neighbours))
        roots = (
            parents
            if roots is None
            else materialize(
                _replace_with_parent(roots, "root", parents).unionByName(parents)
            )
        )
        contracted = _replace_with_parent(
            _replace_with_parent(edges, "high", parents), "low", parents
        ).filter(F.col("high") != F.col("low"))
        endpoints = F.greatest("high", "low").alias("high"), F.least(
            "high", "low"
        ).alias("low")
        edges = materialize(contracted.select(*endpoints).distinct())
    return edges.toDF("node", "root") if roots is None else roots.select("node", "root")
