"""BK-trees over 64-bit fingerprints, with multiple trees stored in shared arrays.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at distance d from
a node can have matches only under the children keyed d - radius to d + radius, so a search visits only those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pingtrail.llm.batches import offsets_to_parent_indices, concat_ranges

_MAX_DISTANCE = 64


def _distances(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count((some ^ others).view(np.uint64)).astype(np.int64)


def _edge_keys(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (_MAX_DISTANCE + 1) + distances


@dataclass(frozen=True)
class BKForest:
    """BK-trees stored root first in ``values``, delimited by ``offsets``. ``parents`` are relative to each root."""

    values: np.ndarray
    offsets: np.ndarray
    parents: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray, offsets: np.ndarray) -> BKForest:
        """Build each tree by inserting its values in order, vectorized across all trees one level at a time."""
        roots = offsets[offsets_to_parent_indices(offsets)]
        parents = roots.copy()
        pending = np.flatnonzero(np.arange(len(values)) != roots)
        while len(pending):
            current_parents = parents[pending]
            edges = _edge_keys(
                current_parents, _distances(values[pending], values[current_parents])
            )
            _, first_indices, edge_ids = np.unique(
                edges, return_index=True, return_inverse=True
            )
            children = pending[first_indices][edge_ids]
            must_descend = children != pending
            pending = pending[must_descend]
            parents[pending] = children[must_descend]
        return cls(values, offsets, parents - roots)

    def search(
        self, queries: np.ndarray, trees: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search each query's tree and return the query and node indices of all matches within ``radius``."""
        parents = self.parents + self.offsets[offsets_to_parent_indices(self.offsets)]
        children = np.flatnonzero(parents != np.arange(len(parents)))
        edges = _edge_keys(
            parents[children],
            _distances(self.values[children], self.values[parents[children]]),
        )
        order = np.argsort(edges)
        children, edges = children[order], edges[order]

        query_indices = np.arange(len(queries))
        nodes = self.offsets[trees]
        matches = [np.empty((2, 0), np.int64)]
        while len(query_indices):
            distances = _distances(queries[query_indices], self.values[nodes])
            matches.append(np.stack((query_indices, nodes))[:, distances <= radius])
            start = np.searchsorted(
                edges, _edge_keys(nodes, np.maximum(distances - radius, 0))
            )
            stop = np.searchsorted(
                edges,
                _edge_keys(nodes, np.minimum(distances + radius, _MAX_DISTANCE)),
                "right",
            )
            query_indices = np.repeat(query_indices, stop - start)
            nodes = children[concat_ranges(start, stop - start)]
        return tuple(np.concatenate(matches, axis=1))
