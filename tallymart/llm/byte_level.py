"""Encode texts with the tokenizers library, caching the token ids of repeated fragments."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallymart.llm import tasks
from tallymart.llm.fragments import FragmentEncoder

_TEXTS_PER_CALL = 64


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._fragments = None
        if _uses_standard_byte_level(config):
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token_id: len(content) for token_id, content in added_tokens.items()
            }
            self._token_bytes = np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
            )
            self._can_cut = _build_word_boundary_table([*added_tokens.values()])
            self._fragments = FragmentEncoder(self._can_cut, self._encode_fragments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._fragments:
            return self._fragments.encode(texts)
        return pa.array(self._ids_of(texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments concatenated at safe boundaries, then split the ids by byte offset."""
        offsets, content = tasks.unpack_texts(fragments)
        byte_values = np.frombuffer(content, np.uint8)
        boundaries = offsets[1:-1]
        splits = boundaries[
            ~self._can_cut[byte_values[boundaries - 1], byte_values[boundaries]]
        ]
        texts = [
            content[a:b].decode()
            for a, b in pairwise([0, *splits.tolist(), len(content)])
        ]
        ids = np.fromiter(chain.from_iterable(self._ids_of(texts)), np.int32)
        token_starts = tasks.lengths_to_offsets(self._token_bytes[ids])
        return tasks.to_list_array(np.searchsorted(token_starts, offsets), ids)

    def _ids_of(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return one single-threaded encoder per Python worker, so tasks share its fragment cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _uses_standard_byte_level(config: dict) -> bool:
    """Check for standard byte-level pre-tokenization and tokens that match the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    flags = ("lstrip", "rstrip", "single_word")
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _build_word_boundary_table(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level pattern splits in any context.

    It always splits where whitespace follows a visible character or punctuation follows an ASCII
    letter. A byte that may end a multi-byte whitespace character does not count as visible.
    """
    unicode_spaces = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()]
    space_end_bytes = {
        character.encode()[-1] for character in [*unicode_spaces, "\u180e"]
    }
    visible_bytes = [byte for byte in range(0x21, 0xC0) if byte not in space_end_bytes]

    is_boundary = np.zeros((256, 256), bool)
    is_boundary[np.ix_(visible_bytes, [*string.whitespace.encode()])] = True
    is_boundary[
        np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])
    ] = True
    for pair in chain.from_iterable(map(pairwise, added_tokens)):
        is_boundary[pair] = False
    return is_boundary
