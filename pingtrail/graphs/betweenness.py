"""Exact betweenness centrality using Brandes' algorithm, partitioned by source node.

A breadth-first search from a source counts the shortest paths to every node. A backward pass then accumulates each
node's dependency: the fraction of the source's shortest paths that pass through it, summed over all farther nodes.

Each task receives the full adjacency list and a batch of sources. This suits zone-level graphs: 2,500 municipalities
have at most 6 million edges, or 50 MB, regardless of the number of input pings.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.graphs.edges import get_nodes, with_endpoint_values
from pingtrail.operators.skew import repartition_for_compute
from pingtrail.shipping import ship_package
from pingtrail.sources.scratch import materialize

SOURCES_PER_TASK = 64
# Each task needs about 50 bytes of memory per edge.
MAX_EDGES = 20_000_000


def _source_dependencies(
    source: int, offsets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Compute each node's dependency score for one source. ``offsets`` and ``targets`` hold the graph in CSR format."""
    num_nodes = len(offsets) - 1
    path_counts = np.zeros(num_nodes)
    dependencies = np.zeros(num_nodes)
    levels = []
    frontier = np.array([source])
    path_counts[source] = 1
    while len(frontier):
        degrees = offsets[frontier + 1] - offsets[frontier]
        edge_indices = np.repeat(
            offsets[frontier + 1] - np.cumsum(degrees), degrees
        ) + np.arange(degrees.sum())
        is_unvisited = path_counts[targets[edge_indices]] == 0
        src = np.repeat(frontier, degrees)[is_unvisited]
        dst = targets[edge_indices[is_unvisited]]
        new_path_counts = np.bincount(dst, path_counts[src], num_nodes)
        levels.append((src, dst))
        path_counts = path_counts + new_path_counts
        frontier = np.flatnonzero(new_path_counts)
    for src, dst in reversed(levels[1:]):
        dependencies += np.bincount(
            src,
            path_counts[src] / path_counts[dst] * (1 + dependencies[dst]),
            num_nodes,
        )
    return dependencies


def _accumulate_dependencies(adjacency: pa.Table, num_batches: int) -> pa.Table:
    adjacency = adjacency.sort_by("id").combine_chunks()
    ids = adjacency["id"].to_numpy()
    target_lists = adjacency["targets"].chunk(0)
    offsets = target_lists.offsets.to_numpy()
    targets = np.searchsorted(ids, target_lists.values.to_numpy())
    sources = range(adjacency["share"][0].as_py(), len(ids), num_batches)
    return pa.table(
        {
            "id": ids,
            "credit": sum(
                _source_dependencies(source, offsets, targets) for source in sources
            ),
        }
    )


def betweenness(edges: DataFrame) -> DataFrame:
    """Return ``node, betweenness``: each node's normalized betweenness centrality over shortest directed paths."""
    ship_package(edges.sparkSession)
    edges = materialize(edges.select("src", "dst"))
    if edges.count() > MAX_EDGES:
        raise ValueError(
            f"Exact betweenness is for graphs of at most {MAX_EDGES:,} edges; use larger zones"
        )
    nodes = materialize(
        get_nodes(edges).withColumn("id", F.monotonically_increasing_id())
    )
    num_nodes = nodes.count()
    num_batches = max(1, math.ceil(num_nodes / SOURCES_PER_TASK))

    indexed_edges = with_endpoint_values(edges, nodes, "id").select(
        F.col("src_id").alias("id"), "dst_id"
    )
    edges_by_src = indexed_edges.unionByName(
        nodes.select("id"), allowMissingColumns=True
    ).groupBy("id")
    adjacency = edges_by_src.agg(F.collect_list("dst_id").alias("targets"))
    replicated = repartition_for_compute(
        adjacency.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
        ),
        "share",
    )
    dependencies = replicated.groupBy("share").applyInArrow(
        lambda table: _accumulate_dependencies(table, num_batches),
        "id bigint, credit double",
    )
    scores = dependencies.groupBy("id").agg(
        (F.sum("credit") / max(1, (num_nodes - 1) * (num_nodes - 2))).alias(
            "betweenness"
        )
    )
    return nodes.join(scores, "id").drop("id")
