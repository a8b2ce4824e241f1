"""Front-code sorted runs of suffixes for the shuffle, and merge them with a loser tree.

Both steps track each suffix's longest common prefix (LCP) with its predecessor, so comparisons
skip bytes already known to match. See Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter

import numpy as np
import zstandard

# A suffix truncated to the bytes needed for matching, its context (the preceding bytes), and three
# integers that locate the start of the context.
Suffix = tuple[bytes, bytes, int, int, int]

# Pairs of (LCP length with the previous suffix, suffix), in ascending suffix order.
Run = Iterator[tuple[int, Suffix]]

_NUMBERS = 6
_COUNT_BYTES = 4
_EXHAUSTED = (-1, None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the length of the common prefix, assuming the first ``known`` bytes match."""
    end = min(len(one), len(other))
    if known == end or one[known] != other[known]:
        return known
    diff_bits = int.from_bytes(one[known:end]) ^ int.from_bytes(other[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def pack_run(suffixes: Sequence[Suffix]) -> bytes:
    """Sort, front-code and compress suffixes into a serialized run."""
    keys, contexts, *locations = zip(*sorted(suffixes, key=itemgetter(0)))
    lcps = [0, *(common_prefix(prev_key, key) for prev_key, key in pairwise(keys))]
    tails = [key[lcp:] for key, lcp in zip(keys, lcps)]
    metadata = np.array(
        [lcps, [*map(len, tails)], [*map(len, contexts)], *locations], "<i8"
    )
    byte_planes = metadata.view(np.uint8).reshape(_NUMBERS, -1, 8).transpose(0, 2, 1)
    parts = [len(keys).to_bytes(_COUNT_BYTES), byte_planes.tobytes(), *tails, *contexts]
    return zstandard.compress(b"".join(parts), 3)


def unpack_run(packed: bytes) -> Run:
    """Deserialize a run written by ``pack_run``."""
    content = zstandard.decompress(packed)
    metadata_size = int.from_bytes(content[:_COUNT_BYTES]) * _NUMBERS * 8
    byte_planes = np.frombuffer(content, np.uint8, metadata_size, _COUNT_BYTES).reshape(
        _NUMBERS, 8, -1
    )
    metadata = byte_planes.transpose(0, 2, 1).copy().view("<i8").reshape(_NUMBERS, -1)

    key = b""
    tail_offset = _COUNT_BYTES + metadata_size
    context_offset = tail_offset + int(metadata[1].sum())
    for lcp, tail_length, context_length, key_id, key_text, start in zip(
        *metadata.tolist()
    ):
        key = key[:lcp] + content[tail_offset : tail_offset + tail_length]
        yield lcp, (
            key,
            content[context_offset : context_offset + context_length],
            key_id,
            key_text,
            start,
        )
        tail_offset += tail_length
        context_offset += context_length


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs into one with an LCP-aware loser tree.

    Each run's head stores its LCP with the suffix it lost to. Once the winner is emitted, its
    successor and all losers on its path therefore have LCPs relative to the same string. The longer
    LCP wins without reading any bytes; a tie compares only the bytes after the common prefix.
    """
    if not runs:
        return
    lcps, heads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_heads(one: int, other: int) -> tuple[int, int]:
        """Return the winning and losing run indices, and update the loser's LCP with the winner."""
        lcp = lcps[one]
        if lcp != lcps[other] or lcp < 0:
            return (one, other) if lcp > lcps[other] else (other, one)
        first_key = heads[one][0]
        second_key = heads[other][0]
        lcp = common_prefix(first_key, second_key, lcp)
        if second_key[lcp : lcp + 1] < first_key[lcp : lcp + 1]:
            one, other = other, one
        lcps[other] = lcp
        return one, other

    num_runs = len(runs)
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], _EXHAUSTED)
        node = (winner + num_runs) >> 1
        while node:
            if lcps[losers[node]] >= lcps[winner]:
                winner, losers[node] = compare_heads(winner, losers[node])
            node >>= 1
