"""Modularity-based community detection for undirected weighted graphs."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.graphs.blocks import with_block_count, apply_per_block
from pingtrail.graphs.components import connected_components
from pingtrail.graphs.edges import (
    symmetrize_edges,
    get_nodes,
    relabel_nodes,
    with_endpoint_values,
    with_graph_total,
)
from pingtrail.graphs.louvain import block_communities
from pingtrail.shipping import ship_package
from pingtrail.sources.scratch import materialize

# The membership query plan grows by one join per iteration, so it is materialized after this many iterations.
CHECKPOINT_INTERVAL = 8


def _merge_nodes(edges: DataFrame, merges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each ``node`` listed in ``merges`` with its ``community`` and sum the weights of parallel edges."""
    labelled_edges = with_endpoint_values(edges, merges, "community", by, "left")
    endpoints = [
        F.coalesce(f"{endpoint}_community", endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    return labelled_edges.groupBy(*endpoints, *by, "total").agg(
        F.sum("weight").alias("weight")
    )


def _find_improving_merges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find merges of ``node`` into ``community`` that can be applied simultaneously and together increase modularity.

    Each community proposes a merge into the larger neighbour with the most significant excess over the expected
    edge weight. Its proposal is dropped if it is itself a merge target. Each target ranks its proposals by relative
    edge weight and accepts each only if it still increases modularity, assuming all earlier ones are accepted.
    """
    src_volume, dst_volume = (
        F.sum("weight").over(Window.partitionBy(endpoint, *by)).cast("double")
        for endpoint in ("src", "dst")
    )
    edges_with_volumes = edges.withColumn("other", dst_volume).withColumn(
        "own", src_volume
    )
    gain = F.col("weight") - F.col("own") * F.col("other") / F.col("total")
    candidates = edges_with_volumes.filter(
        (gain > 0) & F.expr("(own, src) < (other, dst)")
    )
    candidate_window = Window.partitionBy("src", *by).orderBy(
        (gain / F.sqrt("other")).desc(), "dst"
    )
    proposals = candidates.withColumn(
        "choice", F.row_number().over(candidate_window)
    ).filter(F.col("choice") == 1)

    proposal_endpoints = proposals.select(
        "*", F.posexplode(F.array("src", "dst")).alias("is_target", "party")
    )
    is_merge_target = F.max("is_target").over(Window.partitionBy("party", *by))
    eligible_proposals = proposal_endpoints.withColumn(
        "picked", is_merge_target
    ).filter(F.col("picked") == 0)

    target_window = Window.partitionBy("dst", *by).orderBy(
        (F.col("weight") / F.col("own")).desc(), "src"
    )
    accepted_proposals = eligible_proposals.withColumn(
        "other", F.col("other") + F.sum("own").over(target_window) - F.col("own")
    ).filter(gain > 0)
    return accepted_proposals.select(
        *by, F.col("src").alias("node"), F.col("dst").alias("community")
    )


def _edges_with_total_weight(
    undirected_edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Symmetrize the edges and add ``total``, each graph's total weight over both directions."""
    return with_graph_total(
        symmetrize_edges(undirected_edges), F.sum("weight").alias("total"), by
    )


def detect_communities(
    undirected_edges: DataFrame, by: Sequence[str] = (), seeds: DataFrame | None = None
) -> DataFrame:
    """Return ``node, community`` after merging adjacent communities until no merge increases modularity.

    Starts from singleton communities, or from the connected groups (``node, community``) in ``seeds``. Results are
    deterministic, and each community is connected and labelled with its smallest node. ``undirected_edges`` is read
    more than once.
    """
    edges = _edges_with_total_weight(undirected_edges, by)
    memberships = get_nodes(undirected_edges, by).withColumn("community", F.col("node"))
    merges = seeds
    for iteration in itertools.count(1):
        if merges is not None:
            edges = _merge_nodes(edges, merges, by)
            memberships = relabel_nodes(memberships, merges, "community", by)
        if iteration % CHECKPOINT_INTERVAL == 0:
            memberships = materialize(memberships)
        edges = materialize(edges)
        merges = materialize(_find_improving_merges(edges, by))
        if merges.isEmpty():
            min_node = F.min("node").over(Window.partitionBy("community", *by))
            return materialize(
                memberships.select(*by, "node", min_node.alias("community"))
            )


def detect_communities_per_graph(
    undirected_edges: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Run ``detect_communities`` on many graphs, such as one per date, seeded by running Louvain on each block.

    Only cross-block merges in large graphs still need joins, which avoids most of the iterations.
    """
    ship_package(undirected_edges.sparkSession)
    undirected_edges = materialize(undirected_edges)
    edges = with_block_count(_edges_with_total_weight(undirected_edges, by), by)
    seeds = apply_per_block(
        edges, by, block_communities, "node string, community string"
    )
    return detect_communities(undirected_edges, by, materialize(seeds))


def compute_modularities(
    undirected_edges: DataFrame, memberships: DataFrame, *label_cols: Column
) -> list[float]:
    """Compute one graph's weighted Newman modularity for each of ``label_cols``, evaluated on ``memberships``."""
    edges = with_endpoint_values(
        symmetrize_edges(undirected_edges),
        memberships.withColumn("labels", F.array(*label_cols)),
        "labels",
    )
    exploded_edges = edges.select(
        "weight", "dst_labels", F.posexplode("src_labels").alias("split", "label")
    )
    internal_weight = F.when(
        F.get("dst_labels", "split") == F.col("label"), F.col("weight")
    ).otherwise(0)
    community_weights = exploded_edges.groupBy("split", "label").agg(
        F.sum(internal_weight).alias("inside"), F.sum("weight").alias("volume")
    )
    modularity = (
        F.sum("inside") / F.sum("volume")
        - F.sum(F.col("volume") ** 2) / F.sum("volume") ** 2
    )
    modularities = dict(community_weights.groupBy("split").agg(modularity).collect())
    return [modularities.get(index, 0.0) for index in range(len(label_cols))]


def detect_best_communities(
    undirected_edges: DataFrame, prefix_lengths: Sequence[int] = ()
) -> DataFrame:
    """Run ``detect_communities``, ensuring modularity is no lower than grouping nodes by any given code prefix.

    Greedy merging can end in a poor local optimum. If an administrative grouping scores higher, detection is rerun
    with the best grouping's connected components as seeds, which can only improve on that baseline.
    """
    undirected_edges = materialize(undirected_edges)
    communities = detect_communities(undirected_edges)
    prefix_labels = (F.substring("node", 1, length) for length in prefix_lengths)
    score, *baseline_scores = compute_modularities(
        undirected_edges, communities, F.col("community"), *prefix_labels
    )
    best_baseline_score, best_length = max(
        zip(baseline_scores, prefix_lengths), default=(score, 0)
    )
    if best_baseline_score <= score + 1e-12:
        return communities
    components = connected_components(
        undirected_edges.filter(
            F.substring("src", 1, best_length) == F.substring("dst", 1, best_length)
        )
    )
    return detect_communities(
        undirected_edges,
        seeds=components.select("node", F.col("component").alias("community")),
    )
