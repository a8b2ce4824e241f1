"""Select representative suffixes for all sliding windows of a text using minimizers.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer: the position
whose next eight bytes have the smallest hash. This depends only on the window's content, so equal
windows have their anchors at the same offset, and the suffixes starting there share at least a
fixed-length prefix, the *head*. Consecutive windows usually share an anchor and form a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymart.llm.hashing import combine_hashes
from tallymart.llm.tasks import mark_run_starts

SHORTEST_WINDOW, LONGEST_WINDOW = 8, 1 << 15

_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


class Segments(NamedTuple):
    """Text index, byte offsets and head hash for each segment of the concatenated texts."""

    owners: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    heads: np.ndarray


def head_length(window: int) -> int:
    """Return the minimum number of bytes from a window's anchor to its end."""
    return 8 * min(max(window // 16, 1), 4)


def find_segments(
    content: bytes, offsets: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield segments so that each window lying within a single text belongs to exactly one."""
    n_windows = len(content) - window + 1
    if n_windows <= 0:
        return
    head_size = head_length(window)
    n_candidates = window - head_size + 1
    ngrams = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    boundaries = np.union1d(offsets, offsets - window + 1)

    for low in range(0, n_windows, _WINDOWS_PER_STEP):
        high = min(low + _WINDOWS_PER_STEP, n_windows)
        anchors = low + _find_minimizer_positions(
            ngrams[low : high + n_candidates - 1], n_candidates
        )
        chunk_boundaries = boundaries[
            np.searchsorted(boundaries, low) : np.searchsorted(boundaries, high)
        ]
        starts = np.union1d(
            low + np.flatnonzero(mark_run_starts(anchors)), chunk_boundaries
        )
        ends = np.append(starts[1:], high) + window - 1
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = ends <= offsets[text_indices + 1]

        segment_anchors = anchors[starts[in_bounds] - low]
        head_hashes = np.zeros(len(segment_anchors), np.uint64)
        for byte_offset in range(0, head_size, 8):
            head_hashes = combine_hashes(
                head_hashes, ngrams[segment_anchors + byte_offset]
            )
        head_hashes = (head_hashes >> np.uint64(1)).view(np.int64)
        yield Segments(
            text_indices[in_bounds],
            starts[in_bounds],
            segment_anchors,
            ends[in_bounds],
            head_hashes,
        )


def _find_minimizer_positions(values: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost index of the minimum hash in each sliding window of ``width`` values."""
    minima = combine_hashes(values, 1) & ~_POSITION_MASK | np.arange(
        len(values), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)
