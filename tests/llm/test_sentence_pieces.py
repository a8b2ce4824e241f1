import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallymart.llm import jobs
from tallymart.llm.backtracking import BacktrackingEncoder
from tallymart.llm.sentence_pieces import PieceEncoder, decode_pieces, encode_pieces
from tallymart.llm.vocabularies import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(jobs.SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def encoder(path):
    return PieceEncoder(Path(path).read_bytes())


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), max_size=25
    ),
    st.text("aabb?", max_size=40),
)
def test_backtracking_matches_bpe_merging_for_any_scores_and_ties(merge_scores, text):
    encoder = BacktrackingEncoder({"a": 0, "b": 0, **merge_scores})
    assert encoder.split(text) == encoder.merge(text)


def test_backtracks_when_longest_match_has_no_valid_continuation():
    encoder = BacktrackingEncoder({"a": 0, "b": 0, "c": 0, "ab": 1, "bc": 2})
    assert encoder.split("abc") == ["a", "bc"]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text(" ▁\n\r.=-eth"), min_size=1))
def test_token_ids_match_sentencepiece_for_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_token_ids_match_sentencepiece_for_concatenated_pieces_and_long_runs(
    encoder, library
):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(library.vocab_size())))
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        char * length + "x" for char in " =-a." for length in [*range(70), 20_001]
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_matches_sentencepiece_for_edge_case_rows(spark, path, library):
    records = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000)]),
        (None, "no id"),
        (4, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in records]
    expected = sort_rows(
        (doc_id, token_ids, library.decode(token_ids) or "")
        for doc_id, token_ids in encoded
    )
    assert rows(decode_pieces(encode_pieces(docs, path), path)) == expected


def test_empty_input_returns_no_rows_and_null_token_ids_decode_to_empty_text(
    spark, path
):
    assert rows(decode_pieces(encode_pieces(documents(spark, []), path), path)) == []
    assert rows(decode_pieces(spark.sql("SELECT 1 AS doc_id, NULL AS ids"), path)) == [
        (1, [], "")
    ]


def test_rejects_unigram_model(spark, path, tmp_path):
    model = ModelProto.FromString(Path(path).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="merge type"):
        encode_pieces(documents(spark, []), str(tmp_path / "unigram.model"))


def test_job_digests_match_sentencepiece(spark, small_dir, library):
    def build_expected_row(doc):
        token_ids = library.encode(doc["text"])
        texts = (",".join(map(str, token_ids)), library.decode(token_ids))
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    result_df = jobs.sentence_piece_round_trip(spark, small_dir)
    assert rows(result_df) == sorted(
        map(build_expected_row, read_parquet_rows(small_dir))
    )
