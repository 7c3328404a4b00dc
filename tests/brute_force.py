"""Brute-force reference implementations of graph metrics, for graphs small enough to fit in dense matrices."""

import collections
import itertools
import math

import numpy as np


def _adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        matrix[node_index[src], node_index[dst]] += weight
    return nodes, matrix


def _all_pairs_distances(lengths):
    distances = lengths.copy()
    np.fill_diagonal(distances, 0)
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return distances


def pagerank(edges):
    nodes, matrix = _adjacency_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1
    transitions = matrix / matrix.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, ranks.tolist()))


def betweenness(edges):
    nodes, matrix = _adjacency_matrix(edges)
    hops = _all_pairs_distances(np.where(matrix > 0, 1.0, np.inf))
    path_counts = sum(
        np.linalg.matrix_power(1.0 * (matrix > 0), int(n)) * (hops == n)
        for n in set(hops.flat) - {np.inf}
    )
    centrality = {}
    for via, node in enumerate(nodes):
        via_counts = np.outer(path_counts[:, via], path_counts[via, :]) * (
            hops[:, [via]] + hops[[via], :] == hops
        )
        via_counts[via, :] = via_counts[:, via] = 0
        centrality[node] = float((via_counts / np.maximum(path_counts, 1)).sum()) / max(
            1, (len(nodes) - 1) * (len(nodes) - 2)
        )
    return centrality


def strong_components(edges):
    nodes, matrix = _adjacency_matrix(edges)
    reachable = np.isfinite(_all_pairs_distances(np.where(matrix > 0, 1.0, np.inf)))
    mutually_reachable = reachable & reachable.T
    return [
        (node, nodes[row.argmax()], int(row.sum()))
        for node, row in zip(nodes, mutually_reachable)
    ]


def effective_distances(edges):
    nodes, matrix = _adjacency_matrix(edges)
    source = int(matrix.sum(axis=1).argmax())
    with np.errstate(divide="ignore"):
        lengths = 1 - np.log(matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1))
    distances = _all_pairs_distances(lengths)[source].tolist()
    return [
        (node, nodes[source], None if math.isinf(distance) else distance)
        for node, distance in zip(nodes, distances)
    ]


def earliest_arrivals(trips, start_ts):
    out_degree = collections.Counter(trip[0] for trip in trips)
    arrivals = {min(out_degree, key=lambda node: (-out_degree[node], node)): start_ts}
    previous = None
    while arrivals != previous:
        previous = dict(arrivals)
        for src, dst, departure_ts, arrival_ts in trips:
            if arrivals.get(src, math.inf) <= departure_ts:
                arrivals[dst] = min(arrival_ts, arrivals.get(dst, arrival_ts))
    return [
        (node, arrivals.get(node))
        for node in {node for trip in trips for node in trip[:2]}
    ]


def build_adjacency(edges):
    neighbours = collections.defaultdict(set)
    for src, dst, *_ in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    return neighbours


def core_numbers(edges):
    neighbours, cores = build_adjacency(edges), {}
    remaining = set(neighbours)
    for k in itertools.count(1):
        while low_degree := {
            node for node in remaining if len(neighbours[node] & remaining) < k
        }:
            remaining -= low_degree
        if not remaining:
            return [(node, len(neighbours[node]), core) for node, core in cores.items()]
        cores |= dict.fromkeys(remaining, k)


def is_connected(nodes, neighbours):
    seen, frontier = set(), {min(nodes)}
    while frontier:
        seen |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node] & nodes
        } - seen
    return seen == nodes


def modularity_and_best_merge(edges, community_of):
    """Return the modularity of a community assignment and the maximum gain from merging two communities."""
    total_weight = sum(weight for *_, weight in edges)
    volume = collections.Counter()
    pair_shares = collections.Counter()
    for src, dst, weight in edges:
        pair = tuple(sorted([community_of(src), community_of(dst)]))
        pair_shares[pair] += weight / total_weight
        for community in pair:
            volume[community] += weight / (2 * total_weight)
    gains = [
        share - 2 * volume[left] * volume[right]
        for (left, right), share in pair_shares.items()
        if left != right
    ]
    return sum(
        pair_shares[community, community] - share**2
        for community, share in volume.items()
    ), max(gains, default=0)
