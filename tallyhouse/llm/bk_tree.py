"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first.

The children of a node are keyed by their Hamming distance to it. By the triangle inequality, all
matches for a query at distance d from a node are in the subtrees keyed d - radius to d + radius.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

_NUM_DISTANCES = 65


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distance between arrays of signed 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


@dataclass(frozen=True)
class BKTree:
    """Array-backed BK-tree with ``nodes`` in level order. ``edges[i]`` leads to ``nodes[i + 1]``.

    Each edge is encoded as ``parent_index * 65 + distance``, so the edges are sorted in ascending
    order and a parent's edges within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> Self:
        """Build a tree from one or more fingerprints. Input order and duplicates have no effect."""
        pending = np.unique(fingerprints)
        nodes = pending[:1]
        edges = np.zeros(0, np.int64)
        pending = pending[1:]
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            keys = parents * _NUM_DISTANCES + hamming_distance(pending, nodes[parents])
            new_edges, first_idx, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + inverse, first_idx)
            nodes = np.append(nodes, pending[first_idx])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_idx)
        return cls(nodes, edges)

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, node) pairs within ``radius`` bits, as two fingerprint arrays."""
        matched_queries = [queries[:0]]
        matched_nodes = [queries[:0]]
        node_idx = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming_distance(queries, self.nodes[node_idx])
            is_match = distances <= radius
            matched_queries.append(queries[is_match])
            matched_nodes.append(self.nodes[node_idx[is_match]])
            min_key = node_idx * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            max_key = node_idx * _NUM_DISTANCES + np.minimum(
                distances + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_key)
            counts = np.searchsorted(self.edges, max_key, "right") - starts
            queries = np.repeat(queries, counts)
            node_idx = concat_ranges(starts + 1, counts)
        return np.concatenate(matched_queries), np.concatenate(matched_nodes)
