"""Louvain community detection within one block. Integer weights keep gains exact and tie-breaking deterministic."""

from __future__ import annotations

from collections import OrderedDict

import pandas as pd

AdjacencyList = list[dict[int, int]]


def _build_adjacency_list(edges: pd.DataFrame, num_nodes: int) -> AdjacencyList:
    """Build a weighted adjacency list in ascending node order, excluding self-loops and cross-block edges."""
    internal_edges = edges[(edges["src"] >= 0) & (edges["src"] != edges["dst"])]
    adjacency: AdjacencyList = [{} for _ in range(num_nodes)]
    for (node, neighbour), weight in (
        internal_edges.groupby(["dst", "src"])["weight"].sum().items()
    ):
        adjacency[node][neighbour] = weight
    return adjacency


def _run_local_moving(
    adjacency: AdjacencyList, strengths: list[int], total_weight: int
) -> list[int]:
    """Move each node to the community with the highest modularity gain, requeuing its neighbours after a move."""
    labels = list(range(len(strengths)))
    volumes = list(strengths)
    queue = OrderedDict.fromkeys(labels)
    while queue:
        node, _ = queue.popitem(last=False)
        current_label, strength = labels[node], strengths[node]
        volumes[current_label] -= strength
        # Ties go to the first entry, the current community, so a node moves only for a strictly higher gain.
        weight_by_label = {current_label: 0}
        for neighbour, weight in adjacency[node].items():
            weight_by_label[labels[neighbour]] = (
                weight_by_label.get(labels[neighbour], 0) + weight
            )
        gains = {
            label: weight * total_weight - strength * volumes[label]
            for label, weight in weight_by_label.items()
        }
        labels[node] = best_label = max(gains, key=gains.get)
        volumes[best_label] += strength
        if best_label != current_label:
            queue.update(
                (neighbour, None)
                for neighbour in adjacency[node]
                if labels[neighbour] != best_label
            )
    return labels


def _split_disconnected_communities(
    adjacency: AdjacencyList, labels: list[int]
) -> pd.Series:
    """Assign an id to each connected component of each community. Moving a node out can disconnect a community."""
    root_by_node: dict[int, int] = {}
    for root in range(len(labels)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in root_by_node:
                root_by_node[node] = root
                stack += [
                    neighbour
                    for neighbour in adjacency[node]
                    if labels[neighbour] == labels[root]
                ]
    return pd.Series(pd.factorize(pd.Series(root_by_node).sort_index())[0])


def block_communities(block: pd.DataFrame) -> pd.DataFrame:
    """Return ``node, community`` given all edges (``src, dst, weight``) ending in a block and their graph's ``total``.

    Cross-block edges count towards node strength, so every step increases the modularity of the whole graph.
    Communities are connected and labelled with their smallest node, and no pairwise merge increases modularity.
    """
    dst_indices, nodes = pd.factorize(block["dst"], sort=True)
    edges = pd.DataFrame(
        {
            "src": nodes.get_indexer(block["src"]),
            "dst": dst_indices,
            "weight": block["weight"].to_numpy(),
        }
    )
    memberships = pd.Series(range(len(nodes)))
    total_weight = block["total"].iloc[0].item()
    while True:
        strengths = edges.groupby("dst")["weight"].sum().tolist()
        adjacency = _build_adjacency_list(edges, len(strengths))
        labels = _split_disconnected_communities(
            adjacency, _run_local_moving(adjacency, strengths, total_weight)
        )
        if labels.is_unique:
            return pd.DataFrame(
                {
                    "node": nodes,
                    "community": pd.Series(nodes)
                    .groupby(memberships)
                    .transform("first"),
                }
            )
        memberships = memberships.map(labels)
        edges = edges.assign(
            **{
                endpoint: labels.reindex(edges[endpoint], fill_value=-1).to_numpy()
                for endpoint in ("src", "dst")
            }
        )
