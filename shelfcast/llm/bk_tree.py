"""Burkhard-Keller trees over 64-bit fingerprints, built and searched one level at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfcast.llm.batches import expand_ranges

# Edges are encoded as ``parent * _FAN_OUT + distance``, for Hamming distances from 0 to 64.
_FAN_OUT = 65
_ROOT = -1
# Each probe visits a node at most once, so the batch size bounds search memory.
_PROBE_BATCH_SIZE = 256


class Forest(NamedTuple):
    """One BK-tree per value of ``fingerprint & mask``.

    ``edges`` holds each node's incoming edge.
    """

    nodes: np.ndarray
    edges: np.ndarray
    mask: int

    @classmethod
    def of(cls, hashes: np.ndarray, mask: int) -> "Forest":
        """Build a forest from distinct fingerprints, inserting them in input order."""
        edges = np.full(len(hashes), _ROOT)
        pending = np.arange(len(hashes))
        branch = hashes & mask
        while len(pending):
            # The first node on each branch becomes the subtree root; the rest move down a level.
            _, first_idx, group_idx = np.unique(
                branch, return_index=True, return_inverse=True
            )
            parent = pending[first_idx][group_idx]
            pending, parent = pending[pending != parent], parent[pending != parent]
            branch = parent * _FAN_OUT + _hamming_distance(
                hashes[pending], hashes[parent]
            )
            edges[pending] = branch
        return cls(hashes, edges, mask)

    def search(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, node) indices with equal masked bits and distance <= ``radius``.

        By the triangle inequality, the search only needs to follow edges whose Hamming distance is
        within ``radius`` of the distance between the probe and the parent.
        """
        children = np.lexsort((self.nodes & self.mask, self.edges))
        edges = self.edges[children]
        root_keys = self.nodes[children[edges == _ROOT]] & self.mask
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            probe_idx = np.arange(start, min(start + _PROBE_BATCH_SIZE, len(probes)))
            keys = probes[probe_idx] & self.mask
            begin = np.searchsorted(root_keys, keys)
            end = np.searchsorted(root_keys, keys, "right")
            while len(probe_idx):
                range_idx, child_idx = expand_ranges(begin, end)
                probe_idx = probe_idx[range_idx]
                node_idx = children[child_idx]
                dist = _hamming_distance(probes[probe_idx], self.nodes[node_idx])
                yield probe_idx[dist <= radius], node_idx[dist <= radius]
                min_dist = np.maximum(dist - radius, 0)
                max_dist = np.minimum(dist + radius, 64)
                begin = np.searchsorted(edges, node_idx * _FAN_OUT + min_dist)
                end = np.searchsorted(edges, node_idx * _FAN_OUT + max_dist, "right")


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
