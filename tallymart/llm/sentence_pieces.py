"""Encode and decode documents, exactly matching a SentencePiece BPE model.

The SentencePiece library handles normalization and decoding; ``backtracking`` handles tokenization.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallymart.llm import tasks
from tallymart.llm.backtracking import BacktrackingEncoder
from tallymart.llm.documents import select_id_and_text
from tallymart.llm.fragments import FragmentEncoder
from tallymart.llm.vocabularies import broadcast_file

# Normalization replaces spaces with this marker. The encoder maps it back to a one-byte space.
_SPACE_MARK = "▁"

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

_Piece = ModelProto.SentencePiece


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, without BOS or EOS tokens.

    Null or empty text produces no tokens, and long texts are not truncated. Null and duplicate
    document ids pass through. Other columns are ignored, and empty input returns an empty result.

    Args:
        decode: Add the ``text`` that ``decode_pieces`` would return, in the same Python worker.

    Raises:
        ValueError: If the model is not a BPE model with byte fallback, or has user-defined
            or unused pieces.
    """
    model = broadcast_file(docs.sparkSession, model_path)
    _parse_supported_model(model.value)

    def encode_batches(batches: tasks.Batches) -> tasks.Batches:
        encoder = _get_encoder(model.value)
        for batch in tasks.slice_text_batches(batches):
            encoded = batch.select(["doc_id"]).append_column(
                "ids", encoder.encode(batch["text"])
            )
            yield _with_decoded_text(encoded, encoder.processor) if decode else encoded

    return tasks.map_batches(
        select_id_and_text(docs),
        encode_batches,
        _DECODED_SCHEMA if decode else _ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``. Null or empty ``ids`` give empty text."""
    model = broadcast_file(encoded.sparkSession, model_path)

    def decode_batches(batches: tasks.Batches) -> tasks.Batches:
        processor = SentencePieceProcessor(model_proto=model.value)
        return (_with_decoded_text(batch, processor) for batch in batches)

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    rows = encoded.select(F.col("doc_id").cast("long"), ids)
    return tasks.map_batches(rows, decode_batches, _DECODED_SCHEMA)


class PieceEncoder:
    """Encodes batches of texts with a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        self._byte_ids = [
            self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._ids: dict[str, list[int]] = {}
        scores = {}
        for piece_id, piece in enumerate(_parse_supported_model(model).pieces):
            if piece.type == _Piece.NORMAL:
                piece_text = piece.piece.replace(_SPACE_MARK, " ")
                self._ids[piece_text], scores[piece_text] = [piece_id], piece.score
        self._splitter = BacktrackingEncoder(scores)

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece_text in scores for pair in pairwise(piece_text.encode())
        }:
            can_split[pair] = False
        self._fragments = FragmentEncoder(can_split, self._encode_fragments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        normalized = pa.array(
            map(self.processor.normalize, texts.to_pylist()), pa.large_string()
        )
        return self._fragments.encode(
            pc.replace_substring(normalized, _SPACE_MARK, " ")
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.ListArray:
        piece_lists = [
            *map(self._splitter.split, fragments.to_numpy(zero_copy_only=False))
        ]
        ids = [
            self._ids.get(piece) or self._as_bytes(piece)
            for piece in chain(*piece_lists)
        ]
        offsets = tasks.lengths_to_offsets([*map(len, ids)])[
            tasks.lengths_to_offsets([*map(len, piece_lists)])
        ]
        return tasks.to_list_array(
            offsets, np.fromiter(chain.from_iterable(ids), np.int32)
        )

    def _as_bytes(self, character: str) -> list[int]:
        return [
            self._byte_ids[byte]
            for byte in character.replace(" ", _SPACE_MARK).encode()
        ]


@lru_cache(maxsize=1)
def _get_encoder(model: bytes) -> PieceEncoder:
    """Return one encoder per Python worker, so the worker's tasks share the encoder's cache."""
    return PieceEncoder(model)


def _with_decoded_text(
    encoded: pa.RecordBatch, processor: SentencePieceProcessor
) -> pa.RecordBatch:
    offsets, ids = tasks.unpack_lists(encoded["ids"])
    texts = [
        processor.decode(ids[start:end]) if start < end else ""
        for start, end in pairwise(offsets)
    ]
    return encoded.append_column("text", pa.array(texts, pa.string()))


def _parse_supported_model(model: bytes) -> ModelProto:
    model_proto = ModelProto.FromString(model)
    trainer_spec = model_proto.trainer_spec
    if trainer_spec.model_type != TrainerSpec.BPE or not trainer_spec.byte_fallback:
        raise ValueError(
            "Only SentencePiece models of the merge type with byte fallback work"
        )
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED)
        for piece in model_proto.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    return model_proto
