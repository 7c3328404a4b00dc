"""Connected and strongly connected components (SCCs). Each component is labelled with its smallest node."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.functions.aggregates import highest_scoring
from pingtrail.graphs.blocks import (
    is_cross_block_edge,
    with_block_count,
    apply_per_block,
)
from pingtrail.graphs.edges import (
    symmetrize_edges,
    get_nodes,
    relabel_nodes,
    reverse_edges,
    with_endpoint_values,
)
from pingtrail.graphs.propagation import propagate_min_values
from pingtrail.sources.scratch import materialize


def _propagate_min_label(
    edges: DataFrame, by: Sequence[str], symmetric: bool = False
) -> DataFrame:
    """Set each node's ``value`` to the smallest node that can reach it, including itself."""

    def build_shortcuts(labels: DataFrame) -> DataFrame:
        # Pointer jumping collapses long chains: add an edge from each label to its node, and back if symmetric.
        shortcuts = labels.select(
            *by, F.col("value").alias("src"), F.col("node").alias("dst")
        )
        return symmetrize_edges(shortcuts) if symmetric else shortcuts

    labels = get_nodes(edges, by).withColumn("value", F.col("node"))
    return propagate_min_values(
        labels, edges, F.col("value"), by, shortcuts=build_shortcuts
    )


def _with_component_size(memberships: DataFrame, by: Sequence[str]) -> DataFrame:
    size = F.count("*").over(Window.partitionBy("component", *by))
    return memberships.select(*by, "node", "component", size.alias("component_size"))


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``node, component, component_size`` for the connected components, ignoring edge direction."""
    labels = _propagate_min_label(
        symmetrize_edges(materialize(edges.select(*by, "src", "dst"))),
        by,
        symmetric=True,
    )
    return _with_component_size(labels.withColumnRenamed("value", "component"), by)


def _find_scc_within_blocks(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``node, component`` by running Kosaraju's algorithm on each block's internal edges."""

    def run_kosaraju(block: pd.DataFrame) -> pd.DataFrame:
        def dfs_postorder(
            root: str, adjacency: dict[str, list[str]], seen: set[str]
        ) -> Iterator[str]:
            stack = [] if root in seen else [root]
            seen.add(root)
            while stack:
                if not adjacency[stack[-1]]:
                    yield stack.pop()
                elif (node := adjacency[stack[-1]].pop()) not in seen:
                    seen.add(node)
                    stack.append(node)

        successors = defaultdict(list)
        predecessors = defaultdict(list)
        visited = set()
        assigned = set()
        for src, dst in zip(block["src"], block["dst"]):
            successors[src].append(dst)
            predecessors[dst].append(src)
        postorder = [
            node
            for root in list(successors)
            for node in dfs_postorder(root, successors, visited)
        ]
        components = [
            sorted(dfs_postorder(root, predecessors, assigned))
            for root in reversed(postorder)
        ]
        return pd.DataFrame(
            [(node, component[0]) for component in components for node in component],
            columns=["node", "component"],
        )

    return apply_per_block(
        edges.where(~is_cross_block_edge()),
        by,
        run_kosaraju,
        "node string, component string",
    )


def _find_scc_by_joins(edges: DataFrame, by: Sequence[str]) -> Iterator[DataFrame]:
    """Yield batches of ``node, component`` until every node on a cycle has been assigned.

    Each node is labelled with its smallest upstream and smallest downstream node. If the labels match, they
    identify its component. Otherwise it can only share a component with nodes that have the same label pair, so
    all other edges are pruned and the search repeats on the remaining subgraph.
    """
    while not (edges := materialize(edges)).isEmpty():
        forward_edges = edges.withColumn("way", F.lit("up"))
        backward_edges = reverse_edges(edges).withColumn("way", F.lit("down"))
        min_labels = [
            F.min(F.when(F.col("way") == direction, F.col("value"))).alias(direction)
            for direction in ("up", "down")
        ]
        labels = _propagate_min_label(
            forward_edges.unionByName(backward_edges), [*by, "way"]
        ).groupBy("node", *by)
        labels = materialize(labels.agg(F.struct(*min_labels).alias("ends")))
        is_resolved = F.expr("ends.up = ends.down")
        yield labels.where(is_resolved).select(
            *by, "node", F.col("ends.up").alias("component")
        )
        unresolved_edges = with_endpoint_values(
            edges, labels.where(~is_resolved), "ends", by
        )
        edges = unresolved_edges.where(F.col("src_ends") == F.col("dst_ends")).select(
            edges.columns
        )


def strongly_connected_components(
    edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``node, component, component_size`` for the strongly connected components.

    SCCs within each block are first contracted to single nodes. Joins then find the SCCs that span blocks.
    """
    edges = with_block_count(materialize(edges.select(*by, "src", "dst")), by)
    memberships = get_nodes(edges, by).withColumn("component", F.col("node"))
    memberships = materialize(
        relabel_nodes(memberships, _find_scc_within_blocks(edges, by), "component", by)
    )
    contracted_edges = with_endpoint_values(
        edges.where(F.col("blocks") > 1), memberships, "component", by
    )
    contracted_edges = contracted_edges.select(
        *by, F.col("src_component").alias("src"), F.col("dst_component").alias("dst")
    )
    for merges in _find_scc_by_joins(
        contracted_edges.where(F.col("src") != F.col("dst")).distinct(), by
    ):
        memberships = materialize(relabel_nodes(memberships, merges, "component", by))
    return _with_component_size(memberships, by)


def heaviest_link_components(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on the subgraph formed by each node's highest-weight edge."""
    edges_by_src = symmetrize_edges(materialize(edges)).groupBy("src")
    return connected_components(
        edges_by_src.agg(highest_scoring("dst", F.col("weight")).alias("dst"))
    )
