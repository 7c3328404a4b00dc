"""Weighted PageRank: the stationary distribution of a random walk over the graph."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import share_of_group_total
from pingtrail.graphs.blocks import (
    is_cross_block_edge,
    with_block_count,
    apply_per_block,
)
from pingtrail.graphs.edges import get_nodes
from pingtrail.sources.scratch import materialize


def _solve_blocks(
    edges: DataFrame, by: Sequence[str], num_iterations: int
) -> DataFrame:
    """Solve ``visits[dst] = sum(weight * visits[src])`` within each block, using 1 as the visits of a null ``src``."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        dst_indices, nodes = pd.factorize(block["dst"])
        src_indices = nodes.get_indexer(block["src"])
        weights = block["weight"].to_numpy()
        visits = np.ones(len(nodes) + 1)
        for _ in range(num_iterations):
            visits[:-1] = np.bincount(dst_indices, weights * visits[src_indices])
        return pd.DataFrame({"node": nodes, "visits": visits[:-1]})

    return materialize(
        apply_per_block(edges, by, solve_block, "node string, visits double")
    )


def pagerank(
    edges: DataFrame,
    by: Sequence[str] = (),
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return ``node, pagerank`` for each weighted graph, redistributing the rank of dangling nodes uniformly.

    Ranks are proportional to the expected visit counts of random walks that start once from every node and continue
    with probability ``damping``. Each block is solved locally in a task, and a join propagates cross-block
    contributions until convergence.
    """
    edges = materialize(
        edges.select(
            *by,
            "src",
            "dst",
            (damping * share_of_group_total("weight", "src", *by)).alias("weight"),
        )
    )
    edges = with_block_count(edges, by)
    teleport_edges = (
        get_nodes(edges, [*by, "blocks"])
        .withColumnRenamed("node", "dst")
        .withColumn("weight", F.lit(1.0))
    )
    local_edges = edges.where(~is_cross_block_edge()).unionByName(
        teleport_edges, allowMissingColumns=True
    )
    cross_block_edges = edges.where(is_cross_block_edge())
    num_iterations = math.ceil(math.log(tolerance, damping))

    visits = _solve_blocks(local_edges, by, num_iterations)
    converged = cross_block_edges.isEmpty()
    while not converged:
        contribs = cross_block_edges.join(
            visits.withColumnRenamed("node", "src"), [*by, "src"]
        )
        inflow = contribs.groupBy("dst", *by, "blocks").agg(
            F.sum(F.col("weight") * F.col("visits")).alias("weight")
        )
        prev_visits = visits.withColumnRenamed("visits", "before")
        visits = _solve_blocks(
            local_edges.unionByName(inflow, allowMissingColumns=True),
            by,
            num_iterations,
        )
        exceeds_tolerance = F.col("visits") > F.col("before") * (1 + tolerance)
        converged = (
            visits.join(prev_visits, [*by, "node"]).where(exceeds_tolerance).isEmpty()
        )
    return visits.select(
        *by, "node", share_of_group_total("visits", *by).alias("pagerank")
    )
