"""Tokenize each distinct fragment of a corpus once.

A tokenizer never lets a token span certain byte pairs. Splitting texts at those boundaries gives
fragments, mostly words, that tokenize independently of their context and repeat frequently.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm import tasks

_MAX_REMEMBERED_BYTES = 32 << 20


class FragmentEncoder:
    """Encodes batches of texts using a size-bounded cache of token ids per fragment.

    Args:
        is_boundary: A 256 by 256 lookup table of whether a text may be split between two bytes.
        encode: Returns the token ids of uncached fragments, as lists of ``int32``.
    """

    def __init__(
        self, is_boundary: np.ndarray, encode: Callable[[pa.Array], pa.ListArray]
    ) -> None:
        self._can_cut = is_boundary.T.ravel()
        self._encode = encode
        self._fragments = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Null text gives an empty list."""
        offsets, content = tasks.unpack_texts(texts)
        is_split = np.zeros(len(content) + 1, bool)
        if len(content) > 1:
            is_split[1:-1] = self._can_cut[
                np.ndarray(len(content) - 1, "<u2", content, strides=(1,))
            ]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        buffers = [None, pa.py_buffer(splits), pa.py_buffer(content)]
        fragments = pa.Array.from_buffers(pa.large_string(), len(splits) - 1, buffers)
        dict_encoded = fragments.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return tasks.to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)], ids.values
        )

    def _ids_of(self, unique_fragments: pa.Array) -> pa.ListArray:
        input_idx = (
            pc.index_in(self._fragments, value_set=unique_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(unique_fragments), -1)
        cache_idx[input_idx[cache_hits]] = cache_hits

        cache_misses = unique_fragments.filter(cache_idx < 0)
        if len(cache_misses):
            cache_idx[cache_idx < 0] = len(self._ids) + np.arange(len(cache_misses))
            new_ids = self._encode(cache_misses)
            self._fragments = pa.concat_arrays([self._fragments, cache_misses])
            self._ids = pa.concat_arrays([self._ids, new_ids])
            self._uses = np.pad(self._uses, (0, len(cache_misses)))
        self._uses[cache_idx] += 1

        ids = self._ids.take(cache_idx)
        while self._fragments.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget_rarer_half()
        return ids

    def _forget_rarer_half(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
        self._fragments, self._ids = self._fragments.take(most_used), self._ids.take(
            most_used
        )
        self._uses = self._uses[most_used] // 2
