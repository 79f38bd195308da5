"""A Burkhard-Keller tree over 64-bit fingerprints, with construction and search vectorized per level."""

from dataclasses import dataclass

import numpy as np

from storepulse.llm.tasks import enumerate_groups

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """A tree in which each node's children are keyed by their Hamming distance to it.

    Nodes are numbered in breadth-first order from the root, 0. `edges[i]` leads to node i + 1 and is encoded as
    `parent * 65 + distance`. This keeps the edges sorted, so those within a radius are contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray) -> "BKTree":
        """Build a tree from one or more distinct fingerprints."""
        levels = [fingerprints[:1]]
        edges = [np.zeros(0, np.int64)]
        pending = fingerprints[1:]
        parents = np.zeros(len(fingerprints) - 1, np.int64)
        level_offset = 0
        while len(pending):
            edge_keys = (level_offset + parents) * _NUM_DISTANCES + hamming_distance(
                pending, levels[-1][parents]
            )
            new_edges, inserted_idx, parents = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            level_offset += len(levels[-1])
            levels.append(pending[inserted_idx])
            edges.append(new_edges)
            pending = np.delete(pending, inserted_idx)
            parents = np.delete(parents, inserted_idx)
        return cls(np.concatenate(levels), np.concatenate(edges))

    def search(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all (probe, tree fingerprint) pairs that differ in at most `radius` bits, as two parallel arrays.

        By the triangle inequality, a probe at distance d from a node only needs to follow the edges from d - radius
        to d + radius.
        """
        nodes = np.zeros(len(probes), np.int64)
        matches = [np.zeros((2, 0), probes.dtype)]
        while len(probes):
            candidates = self.fingerprints[nodes]
            distances = hamming_distance(probes, candidates)
            is_match = distances <= radius
            matches.append(np.stack([probes[is_match], candidates[is_match]]))
            start = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            end = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            probe_idx, edge_offset = enumerate_groups(end - start)
            probes = probes[probe_idx]
            nodes = start[probe_idx] + edge_offset + 1
        return tuple(np.concatenate(matches, axis=1))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between two arrays of 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
