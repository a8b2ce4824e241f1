"""Left-to-right byte-pair encoding (BPE) that avoids applying merges to the full text.

A token sequence is the encoding of its text if and only if re-encoding each adjacent pair yields
the same pair. The encoder therefore picks the longest token compatible with the previous one and
backtracks when there is none. Each prefix has a unique encoding, so a position that fails once
always fails. Tracking failed positions in a bitfield keeps the running time linear.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18
_NO_MERGE = -math.inf


class BacktrackingEncoder:
    """Tokenizer equivalent to BPE that applies the highest-scoring merge first, leftmost on ties.

    Args:
        scores: The score of each token. Every character of a token must also be a token.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = dict(scores)
        reachable = {token: token for token in scores if self.merge(token) == [token]}
        self._automaton = ahocorasick.Automaton()
        self._next_shorter: dict[str, str] = {}
        for token in reachable:
            self._automaton.add_word(token, (len(token) - 1, token))
            prefixes = (
                reachable.get(token[:end]) for end in range(len(token) - 1, 0, -1)
            )
            self._next_shorter[token] = next(filter(None, prefixes), "")
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. Out-of-vocabulary characters are returned individually."""
        longest_matches = list(text)
        for end_index, (offset, token) in self._automaton.iter(text):
            longest_matches[end_index - offset] = token

        size = len(text)
        is_compatible = self._compatible
        next_shorter = self._next_shorter.get
        longest_matches.append("")
        failed_positions = bytearray(size // 8 + 1)
        tokens = []
        position = 0
        token = longest_matches[0]
        while position < size:
            if not token:
                failed_positions[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            else:
                end = position + len(token)
                is_dead_end = failed_positions[end >> 3] >> (end & 7) & 1
                if not is_dead_end and (not tokens or is_compatible(tokens[-1], token)):
                    tokens.append(token)
                    position, token = end, longest_matches[end]
                    continue
            token = next_shorter(token, "")
        return tokens

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges to a short text, such as a pair of tokens."""
        get_score = self._scores.get
        parts = list(text)
        pair_scores = [
            get_score(text[i : i + 2], _NO_MERGE) for i in range(len(text) - 1)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _survive_merging(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]
