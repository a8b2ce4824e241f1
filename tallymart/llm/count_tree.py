"""An R-tree over count vectors for finding pairs of similar sets within a tile.

A set's tokens are hashed into buckets, and the counts per bucket form a point. The overlap of two
sets is at most the sum of their points' element-wise minima. The same sum with the upper corner of
a bounding box is an upper bound for every point in the box. See Zhang et al., "A
Transformation-Based Framework for KNN Set Similarity Search" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_LEAF_POINTS = 16
_MIN_GROUPS, _MAX_GROUPS = 16, 4096


class _Box(NamedTuple):
    members: np.ndarray
    upper_corner: np.ndarray
    smallest_size: int
    children: list[_Box]


class CountTree:
    """A bulk-loaded index of non-empty sets, each a sorted array of distinct token hashes."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._sets = sets
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        # With about one token per bucket, few differences cancel out and the bound is tight.
        num_buckets = min(max(int(self._sizes.mean()), _MIN_GROUPS), _MAX_GROUPS)
        counts = [
            np.bincount(tokens % num_buckets, minlength=num_buckets) for tokens in sets
        ]
        self._points = np.array(counts, np.min_scalar_type(self._sizes.max()))
        self._root = self._build(np.arange(len(sets)))

    def similar_pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield the indices and Jaccard similarity of every pair that meets the threshold."""
        for left, right in self.candidates(np.arange(len(self._sets))):
            if similarity := self._verified(left, right):
                yield left, right, similarity

    def merge_labels(self, labels: np.ndarray) -> np.ndarray:
        """Return each set's smallest label reachable through similar pairs and shared labels.

        Already connected pairs are skipped, so a cluster of near-duplicates costs one
        verification per member rather than one per pair.
        """
        labels = labels.copy()
        for left, right in self.candidates(labels):
            if self._verified(left, right):
                low, high = sorted((labels[left], labels[right]))
                labels[labels == high] = low
        return labels

    def candidates(self, labels: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the pairs that the bound cannot prune and whose labels differ when yielded."""
        return self._search(self._root, np.arange(len(self._sets)), labels)

    def _build(self, members: np.ndarray) -> _Box:
        """Build a subtree by splitting on the widest dimension, treating set size as one too."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = []
        if len(members) > _LEAF_POINTS:
            widths = np.ptp(points, axis=0)
            sort_key = (
                sizes if np.ptp(sizes) > widths.max() else points[:, widths.argmax()]
            )
            num_children = min(_FANOUT, -(-len(members) // _LEAF_POINTS))
            sorted_members = members[np.argsort(sort_key, kind="stable")]
            children = [
                self._build(chunk)
                for chunk in np.array_split(sorted_members, num_children)
            ]
        return _Box(members, points.max(axis=0), sizes.min(), children)

    def _search(
        self, box: _Box, queries: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        box_labels = labels[box.members]
        if box_labels.min() == box_labels.max():
            queries = queries[labels[queries] != box_labels[0]]
        queries = self._within_reach(queries, box.upper_corner, box.smallest_size)
        if not len(queries):
            return
        for child in box.children:
            yield from self._search(child, queries, labels)
        for member in () if box.children else box.members.tolist():
            unmerged = queries[(queries < member) & (labels[queries] != labels[member])]
            for query in self._within_reach(
                unmerged, self._points[member], self._sizes[member]
            ):
                if labels[query] != labels[member]:
                    yield query, member

    def _within_reach(
        self, queries: np.ndarray, corner: np.ndarray, min_size: int
    ) -> np.ndarray:
        """Return queries that may match a set of at least ``min_size`` bounded by ``corner``."""
        overlap = np.minimum(self._points[queries], corner).sum(axis=1, dtype=np.int64)
        union = self._sizes[queries] + np.maximum(min_size - overlap, 0)
        return queries[self._reaches(overlap, union)]

    def _verified(self, left: int, right: int) -> float:
        """Return the Jaccard similarity of two sets if it meets the threshold, otherwise 0."""
        overlap = len(
            np.intersect1d(self._sets[left], self._sets[right], assume_unique=True)
        )
        union = self._sizes[left] + self._sizes[right] - overlap
        return overlap / union if self._reaches(overlap, union) else 0.0

    def _reaches(self, overlap: np.ndarray | int, union: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
