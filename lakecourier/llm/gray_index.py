"""A hierarchical index over Gray-ordered fingerprints, for Hamming distance joins.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent fingerprints in Gray order share most of their leading bits. The tree is
built bottom-up, with each parent storing the bits common to two adjacent nodes as a masked pattern.
A top-down traversal accumulates the distance over those bits and prunes a pair of subtrees once it
exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum number of node pairs expanded in one traversal step.
FRONTIER_SIZE = 1 << 16


@dataclass(frozen=True)
class _Level:
    """One tree level. Each node stores the bits its fingerprints share and their cell range."""

    mask: np.ndarray
    pattern: np.ndarray
    first_cell: np.ndarray
    last_cell: np.ndarray

    def parents(self) -> _Level:
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return _Level(
            mask,
            self.pattern[left] & mask,
            self.first_cell[left],
            self.last_cell[right],
        )


class GrayIndex:
    """An index over unsigned fingerprints that are sorted by cell, then by Gray rank."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        self.levels = [_Level(~np.zeros_like(fingerprints), fingerprints, cells, cells)]
        while len(self.levels[-1].mask) > 1:
            self.levels.append(self.levels[-1].parents())

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs `a < b` in the same cell and within `max_distance` bits."""
        root = np.zeros(1, np.int64)
        stack = [(len(self.levels) - 1, root, root, root)]
        while stack:
            height, a, b, distance = stack.pop()
            if height == 0:
                yield a[a < b], b[a < b]
                continue
            a, b, distance = self._descend(height, a, b, distance)
            candidates = np.flatnonzero(distance <= max_distance)
            for offset in range(0, len(candidates), FRONTIER_SIZE):
                chunk = candidates[offset : offset + FRONTIER_SIZE]
                stack.append((height - 1, a[chunk], b[chunk], distance[chunk]))

    def _descend(
        self, height: int, a: np.ndarray, b: np.ndarray, distance: np.ndarray
    ) -> tuple:
        """Return the child pairs that share a cell, adding the distance over newly shared bits."""
        parents = self.levels[height]
        children = self.levels[height - 1]
        counted_bits = np.repeat(parents.mask[a] & parents.mask[b], 4)
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        valid = np.flatnonzero((a <= b) & (b < len(children.mask)))
        overlapping = valid[
            children.last_cell[a[valid]] >= children.first_cell[b[valid]]
        ]
        a, b = a[overlapping], b[overlapping]
        new_bits = children.mask[a] & children.mask[b] & ~counted_bits[overlapping]
        added_distance = np.bitwise_count(
            (children.pattern[a] ^ children.pattern[b]) & new_bits
        )
        return a, b, distance[overlapping // 4] + added_distance

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component, per cell."""
        roots = np.arange(len(self.levels[0].mask))
        for a, b in self.close_pairs(max_distance):
            while (unmerged := roots[a] != roots[b]).any():
                a, b = roots[a[unmerged]], roots[b[unmerged]]
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        return roots
