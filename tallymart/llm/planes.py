"""Compress token ids as byte planes or bit planes.

A block of ids is transposed so that the first byte, or bit, of every id comes first, then the
second, and so on. The high planes of small ids are nearly constant. Each plane is one zstandard
frame, and planes above the block's largest id are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8


def pack_block(ids: np.ndarray, plane_bits: int, level: int = 1) -> list[bytes]:
    """Return the compressed planes of a block of unsigned 32-bit ids, least significant first."""
    bit_width = int(ids.max(initial=0)).bit_length()
    byte_planes = (
        ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: -(-bit_width // 8)].copy()
    )
    if plane_bits == BYTE_PLANES:
        planes = list(byte_planes)
    else:
        planes = [
            np.packbits(byte_planes[bit // 8] & 1 << bit % 8)
            for bit in range(bit_width)
        ]
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def unpack_block(planes: Sequence[bytes], count: int, plane_bits: int) -> np.ndarray:
    """Decompress the ``count`` ids of a block. A corrupt plane raises ``zstandard.ZstdError``."""
    decompressor = zstandard.ZstdDecompressor()
    ids = np.zeros(count, np.uint32)
    for plane_index, compressed in enumerate(planes):
        plane = np.frombuffer(decompressor.decompress(compressed), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=count)
        ids |= plane.astype(np.uint32) << np.uint32(plane_index * plane_bits)
    return ids
