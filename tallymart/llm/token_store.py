"""Store a corpus as one sequence of token ids, in compressed planes with a chunk index.

A store is a directory of two Parquet tables, so Spark can commit it on any file system:

``chunks``
    One row per run of whole documents: their ids and lengths, and ``blocks``, the planes (see
    ``planes``) of each block of ``block_ids`` tokens. Only a chunk's last block may be shorter.
    Chunks are keyed by ``shard``, the writing partition, and token ``offset`` within that shard.
``index``
    One row per chunk: its ``file``, first and last document id, token count, and ``start``, its
    global token offset. The index is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.llm import planes, tasks
from tallymart.llm.byte_level import text_encoder
from tallymart.llm.documents import select_id_and_text
from tallymart.llm.vocabularies import broadcast_file
from tallymart.operators.sequence import add_running_totals

# The encoder matches each batch against its entire cache, so larger batches amortize the cost.
_TEXT_BATCH_BYTES = 8 << 20

_CHUNK_KEY = ["shard", "offset"]

_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block_ids": pa.int32(),
        "plane_bits": pa.int32(),
        "blocks": pa.list_(pa.list_(pa.binary())),
    }
)
_CHUNK_SPARK_SCHEMA = (
    "offset long, doc_ids array<long>, lengths array<long>, block_ids int, plane_bits int, "
    "blocks array<array<binary>>"
)

# Planes are already compressed, and rows are large enough to check the page size after each one.
_CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class PackingConfig:
    """Layout and compression settings for token ids.

    Attributes:
        block_ids: The number of token ids transposed together in one block.
        chunk_ids: The target tokens per chunk. A chunk ends with the document that reaches it.
        plane_bits: ``planes.BYTE_PLANES`` or ``planes.BIT_PLANES``.
        level: The Zstandard compression level.
    """

    block_ids: int = 1 << 16
    chunk_ids: int = 1 << 19
    plane_bits: int = planes.BYTE_PLANES
    level: int = 1

    def __post_init__(self) -> None:
        if (
            self.plane_bits not in (planes.BIT_PLANES, planes.BYTE_PLANES)
            or self.block_ids < 1
        ):
            raise ValueError(
                "A plane is 1 or 8 bits wide, and a block has at least one id"
            )


class TokenStore:
    """Reader and writer for the token store in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        config: PackingConfig = PackingConfig(),
    ) -> None:
        """Tokenize and write documents in ascending ``doc_id`` order, appending ``eos_id`` to each.

        No other special tokens are added. Null or empty text yields only ``eos_id``, and long texts
        are not truncated. Every row is stored: null ids sort first, and duplicate ids are ordered
        deterministically by text. Other columns are ignored, and empty input gives an empty store.
        An existing store is never overwritten.
        """
        tokenizer_broadcast = broadcast_file(self.spark, tokenizer_path)

        def encode_and_pack(batches: tasks.Batches) -> tasks.Batches:
            return _iter_chunks(
                _encode_documents(batches, tokenizer_broadcast.value, eos_id), config
            )

        texts_df = select_id_and_text(docs).withColumn("text_hash", F.hash("text"))
        sort_keys = ["doc_id", "text_hash"]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "text"
        )
        chunks_df = tasks.map_batches(sorted_df, encode_and_pack, _CHUNK_SPARK_SCHEMA)
        sharded_df = chunks_df.withColumn("shard", F.spark_partition_id())
        sharded_df.write.options(**_CHUNK_FILE_OPTIONS).parquet(f"{self.path}/chunks")

        entries_df = self._stored_chunks().selectExpr(
            *_CHUNK_KEY,
            "_metadata.file_name AS file",
            "array_min(doc_ids) AS first_doc_id",
            "array_max(doc_ids) AS last_doc_id",
            "aggregate(lengths, 0L, (total, length) -> total + length) AS n_ids",
        )
        cumulative_df = add_running_totals(entries_df, {"end": "n_ids"}, _CHUNK_KEY)
        index_df = cumulative_df.withColumn("start", F.expr("end - n_ids")).drop("end")
        index_df.write.parquet(f"{self.path}/index")

    def index(self) -> DataFrame:
        """Return the chunk index."""
        return self.spark.read.parquet(f"{self.path}/index")

    def read(self, between: tuple[int, int] | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32 bytes).

        ``between`` filters to an inclusive ``doc_id`` range; only overlapping chunks are unpacked.
        """
        index_df = self.index()
        chunks_df = self._stored_chunks()
        if between:
            min_id, max_id = between
            index_df = index_df.filter(
                (index_df.last_doc_id >= min_id) & (index_df.first_doc_id <= max_id)
            )
            shard_range = index_df.agg(F.min("shard"), F.max("shard")).first()
            chunks_df = chunks_df.filter(F.col("shard").between(*shard_range))

        # One row per shard locates every chunk, so a broadcast join avoids shuffling the chunks.
        shard_offsets_df = index_df.groupBy("shard").agg(
            F.expr("min(start - offset) AS shard_start"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        chunks_df = (
            chunks_df.join(F.broadcast(shard_offsets_df), "shard")
            .filter("offset BETWEEN first_offset AND last_offset")
            .withColumn("start", F.expr("shard_start + offset"))
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        docs_df = tasks.map_batches(chunks_df, _unpack_batches, schema)
        return docs_df.filter(F.col("doc_id").between(*between)) if between else docs_df

    def _stored_chunks(self) -> DataFrame:
        return self.spark.read.schema(f"{_CHUNK_SPARK_SCHEMA}, shard int").parquet(
            f"{self.path}/chunks"
        )


_Document = tuple[int | None, np.ndarray]


def _encode_documents(
    batches: tasks.Batches, tokenizer_bytes: bytes, eos_id: int
) -> Iterator[_Document]:
    for batch in tasks.slice_text_batches(batches, _TEXT_BATCH_BYTES):
        offsets, token_ids = tasks.unpack_lists(
            text_encoder(tokenizer_bytes).encode(batch["text"])
        )
        ids_with_eos = np.insert(token_ids.astype(np.uint32), offsets[1:], eos_id)
        doc_offsets = offsets + np.arange(len(offsets))
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(ids_with_eos, doc_offsets[1:-1])
        )


def _iter_chunks(
    documents: Iterator[_Document], config: PackingConfig
) -> tasks.Batches:
    offset, buffer, num_tokens = 0, [], 0
    for document in documents:
        buffer.append(document)
        num_tokens += len(document[1])
        if num_tokens >= config.chunk_ids:
            yield _pack_chunk(offset, buffer, config)
            offset = offset + num_tokens
            buffer = []
            num_tokens = 0
    if buffer:
        yield _pack_chunk(offset, buffer, config)


def _pack_chunk(
    offset: int, documents: list[_Document], config: PackingConfig
) -> pa.RecordBatch:
    doc_ids, sequences = zip(*documents)
    token_ids = np.concatenate(sequences)
    blocks = np.split(
        token_ids, range(config.block_ids, len(token_ids), config.block_ids)
    )
    row = {
        "offset": offset,
        "doc_ids": doc_ids,
        "lengths": [*map(len, sequences)],
        "block_ids": config.block_ids,
        "plane_bits": config.plane_bits,
        "blocks": [
            planes.pack_block(block, config.plane_bits, config.level)
            for block in blocks
        ],
    }
    return pa.RecordBatch.from_pylist([row], _CHUNK_ARROW_SCHEMA)


def _unpack_batches(batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield _unpack_chunk(batch.slice(row_index, 1).to_pylist()[0])


def _unpack_chunk(chunk: dict) -> pa.RecordBatch:
    offsets = tasks.lengths_to_offsets(chunk["lengths"])
    block_offsets = [*range(0, offsets[-1], chunk["block_ids"]), offsets[-1]]
    blocks = [
        planes.unpack_block(packed, end - start, chunk["plane_bits"])
        for packed, (start, end) in zip(
            chunk["blocks"], pairwise(block_offsets), strict=True
        )
    ]
    token_ids = np.concatenate(blocks).astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
            "start": chunk["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": [token_ids[start:end].tobytes() for start, end in pairwise(offsets)],
        }
    )
