import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallymart.llm import fragments, jobs, planes
from tallymart.llm.byte_level import TextEncoder
from tallymart.llm.token_store import PackingConfig, TokenStore
from tallymart.llm.vocabularies import tokenizer_path
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0\u2003\u180e'.s1é語", "<|endoftext|>", "'ll", "the"]
)
TEXT_LISTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=2)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(jobs.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(Path(path).read_bytes())


def expected_rows(encode, docs, eos_id):
    sequences = [np.array([*encode(text), eos_id], "<u4") for _, text in docs]
    offsets = accumulate(map(len, sequences), initial=0)
    return [
        (doc[0], offset, len(token_ids), token_ids.tobytes())
        for doc, offset, token_ids in zip(docs, offsets, sequences)
    ]


@settings(deadline=None, max_examples=300)
@given(texts=TEXT_LISTS)
def test_fragment_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [*map(encode, texts)]


def test_fragment_cache_eviction_preserves_token_ids(monkeypatch, encoder, encode):
    monkeypatch.setattr(fragments, "_MAX_REMEMBERED_BYTES", 2000)
    for text in (generate_text(seed % 3, 300) for seed in range(8)):
        assert encoder.encode(pa.array([text])).to_pylist() == [encode(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_path = tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = Tokenizer.from_file(word_bpe_path).encode_batch(
        texts, add_special_tokens=False
    )
    actual = TextEncoder(Path(word_bpe_path).read_bytes()).encode(pa.array(texts))
    assert actual.to_pylist() == [encoding.ids for encoding in expected]


@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)), st.sampled_from([1, 8])
)
def test_planes_round_trip(token_ids, plane_bits):
    packed = planes.pack_block(np.array(token_ids, np.uint32), plane_bits)
    assert len(packed) == -(-max(token_ids, default=0).bit_length() // plane_bits)
    assert planes.unpack_block(packed, len(token_ids), plane_bits).tolist() == token_ids


def test_byte_planes_store_one_byte_per_token_and_detect_corruption():
    low_plane, high_plane = planes.pack_block(
        np.array([0x0102, 0x0304], np.uint32), planes.BYTE_PLANES
    )
    assert (zstandard.decompress(low_plane), zstandard.decompress(high_plane)) == (
        b"\x02\x04",
        b"\x01\x03",
    )
    with pytest.raises(zstandard.ZstdError):
        planes.unpack_block(
            [low_plane.replace(b"\x02\x04", b"\x02\x05"), high_plane],
            2,
            planes.BYTE_PLANES,
        )


@pytest.mark.parametrize("plane_bits", [planes.BIT_PLANES, planes.BYTE_PLANES])
def test_multi_file_store_round_trips_in_order(
    spark, tmp_path, path, encode, plane_bits
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *(generate_text(seed, 50) for seed in range(150)),
    ]
    records = [
        (None, "no id"),
        *((n * 10**10 - 5, text) for n, text in enumerate(texts)),
    ]
    records.append(records[-1])
    store = TokenStore(spark, str(tmp_path))
    docs = with_conflicting_columns(documents(spark, records[::-1]))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            docs, path, 70_000, PackingConfig(128, chunk_ids=600, plane_bits=plane_bits)
        )

    expected = expected_rows(encode, records, 70_000)
    assert rows(store.read()) == support.sort_rows(expected)
    assert rows(store.read(between=(records[40][0], records[60][0]))) == expected[40:61]
    index = rows(store.index().select("start", "n_ids", "file"))
    assert len({row[2] for row in index}) > 3
    assert [row[0] for row in index[1:]] == [
        start + size for start, size, _ in index[:-1]
    ]


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path, path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), path, 2)
    assert rows(store.read()) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, ["text"]), path, 2)


def test_job_token_ids_match_reference_tokenizer(spark, small_dir, encode):
    docs = sorted((doc["doc_id"], doc["text"]) for doc in read_parquet_rows(small_dir))
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(encode, docs, 2)
    ]
    assert rows(jobs.stored_token_ids(spark, small_dir)) == expected
