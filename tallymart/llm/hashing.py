"""Split batches of texts into words, and hash words and their n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymart.llm.tasks import lengths_to_offsets, mark_run_starts


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: The distinct words, so that expensive operations run once for each.
        codes: For each word, its index in the vocabulary.
        owners: For each word, the index of its text in the batch.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = pc.list_flatten(word_lists).dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    text_idx = pc.list_parent_indices(word_lists).to_numpy()
    return Words(encoded.dictionary, codes[non_empty], text_idx[non_empty])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise. The result depends on argument order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles, ASCII-lowercased, as sorted integers.

    A text with fewer words gives one shingle containing them all. Each integer packs a length
    prefix and 56 bits of hash, so that long shingles, which tend to be rare, sort first.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))

    # Pad each text with empty slots so that shingles never cross into the next text.
    starts = lengths_to_offsets(word_counts + width - 1)
    slots = np.arange(len(words.codes)) + words.owners * (width - 1)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_lengths = np.zeros(len(word_hashes), np.int32)
    word_hashes[slots] = hash_strings(words.vocabulary)[words.codes]
    word_lengths[slots] = pc.binary_length(words.vocabulary).to_numpy()[words.codes]

    shingle_hashes = word_hashes[:-width]
    shingle_lengths = word_lengths[:-width]
    for offset in range(1, width):
        shingle_hashes = combine_hashes(
            shingle_hashes, word_hashes[offset : offset - width]
        )
        shingle_lengths = shingle_lengths + word_lengths[offset : offset - width]
    length_prefix = np.maximum(127 - shingle_lengths, 0).astype(np.int64)
    shingles = length_prefix << 56 | (shingle_hashes >> np.uint64(8)).view(np.int64)

    sizes = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [values[mark_run_starts(values)] for values in sorted_shingles]
