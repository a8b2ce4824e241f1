import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import jobs, repeats, suffix_runs
from tallymart.llm.documents import row_key
from tallymart.llm.repeats import remove_repeated_substrings
from tallymart.llm.suffix_runs import merge_runs, pack_run, unpack_run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_repeated_spans(texts, window):
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[n : n + window]
        for content in encoded_texts
        for n in range(len(content) - window + 1)
    )
    results = []
    for content in encoded_texts:
        removal_mask = bytearray(len(content))
        for n in range(len(content) - window + 1):
            if window_counts[content[n : n + window]] > 1:
                removal_mask[n : n + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def run_span_removal(spark, texts, window):
    result_rows = (
        remove_repeated_substrings(documents(spark, texts), window)
        .orderBy("doc_id")
        .collect()
    )
    return [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes)
        for row in result_rows
    ]


def unpack_runs(key_groups):
    packed_runs = (
        pack_run([(key, key[::-1], -1, 2**40, 7) for key in keys])
        for keys in key_groups
    )
    return [*map(unpack_run, packed_runs)]


@pytest.mark.parametrize("window", [8, 21, 50, 200])
def test_span_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(1, 150)
    long_text = generate_text(2, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, 30)}{passage[n * 9 :][: window + n % 3 - 1]}#"
            for n in range(3, 40)
        ),
        *("".join(rng.choices("a\x00", k=400)) for _ in range(10)),
        *[
            passage,
            "z" * window,
            "y" * (window + 1),
            "ab " * 500,
            "é" * 300 + "è",
            "ê" + "é" * 150,
        ],
        *[long_text, mutate_text(long_text[50_000:90_000], 1, 150)],
    ]
    assert run_span_removal(spark, texts, window) == brute_force_repeated_spans(
        texts, window
    )


def test_splitting_skewed_prefix_across_buckets_preserves_result(spark):
    texts = [
        f"{generate_text(n, 2)}<one phrase for all>{n % 900:03d}{generate_text(-n, 1)}"
        for n in range(4000)
    ]
    keyed_df = documents(spark, texts).select(*row_key(), "text")
    assert repeats._plan_bucket_layout(keyed_df, 23).crowded_heads
    assert run_span_removal(spark, texts, 23) == brute_force_repeated_spans(texts, 23)


def build_runs_with_all_prefixes_skewed(texts, window):
    doc_ids = range(len(texts))
    batch = pa.record_batch(
        {"key_id": doc_ids, "key_text": [0] * len(texts), "text": texts}
    )
    prefixes = frozenset(
        metadata[0] for _, metadata in repeats._iter_segments([batch], window)
    )
    return pa.concat_batches(
        repeats._sort_into_runs([batch], repeats._BucketLayout(window, 1, prefixes))
    )


def test_task_deduplicates_windows_across_segments():
    output_batch = build_runs_with_all_prefixes_skewed(
        [f"{generate_text(n, 9)} {generate_text(1, 60)}" for n in range(300)], 50
    )
    runs = map(unpack_run, output_batch["run"].drop_null().to_pylist())
    assert set(Counter(suffix[0] for run in runs for _, suffix in run).values()) == {1}


def test_segment_eviction_does_not_lose_repeats(monkeypatch):
    monkeypatch.setattr(repeats, "_SUFFIXES_PER_SORT", 40)
    texts = [f"{generate_text(n, 9)} {generate_text(n % 7, 30)}" for n in range(60)]
    merged_batches = repeats._merge_bucket(
        build_runs_with_all_prefixes_skewed(texts, 50), 50
    )
    spans = repeats._merge_spans(
        pa.concat_batches(merged_batches).to_pandas().to_numpy()
    )
    expected = [
        [n, 0, *span]
        for n, result in enumerate(brute_force_repeated_spans(texts, 50))
        for span in result[0]
    ]
    assert spans.tolist() == expected


def test_matches_never_cross_document_boundaries(spark):
    text = generate_text(1, 60)[:300]
    result_df = remove_repeated_substrings(
        documents(spark, [text[:150], text[150:], text], partitions=1)
    )
    assert rows(result_df.selectExpr("size(removed_spans)")) == [(0,)] * 3


def test_treats_each_row_as_separate_document_and_preserves_columns(spark):
    duplicate_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    shared_prefix = generate_text(3, 60)
    records = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, f"{shared_prefix}é"),
        (0, f"{shared_prefix}è", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    result_df = remove_repeated_substrings(docs)
    assert rows(result_df.select(*(f"`{name}`" for name in docs.columns))) == rows(docs)
    expected = [(0, "\ufffd"), (1, ""), (1, ""), (1, unique_text), (None, "\ufffd")]
    assert rows(result_df.select("doc_id", "kept_text")) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=6).map(str.encode), min_size=1), max_size=9
    )
)
def test_merged_runs_are_sorted_with_correct_common_prefix_lengths(key_groups):
    keys = sorted(key for group in key_groups for key in group)
    lcp_lengths = [len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)]
    expected = [(key, key[::-1], -1, 2**40, 7) for key in keys]
    assert list(merge_runs(unpack_runs(key_groups))) == list(zip(lcp_lengths, expected))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    rng = random.Random(1)
    key_groups = [[b"p" * 100 + rng.randbytes(4) for _ in range(50)] for _ in range(16)]
    runs = [list(run) for run in unpack_runs(key_groups)]
    original_common_prefix = suffix_runs.common_prefix
    matched_lengths = []

    def common_prefix_spy(left, right, known_length):
        matched_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged_lcp_total = sum(lcp for lcp, _ in merge_runs([*map(iter, runs)]))
    assert sum(matched_lengths) == merged_lcp_total - sum(
        lcp for run in runs for lcp, _ in run
    )


def test_job_matches_brute_force(spark, small_dir):
    docs = read_parquet_rows(small_dir)
    sizes = [len(doc["text"].encode()) for doc in docs]
    results = brute_force_repeated_spans([doc["text"] for doc in docs], 200)
    assert rows(jobs.repeated_passages(spark, small_dir)) == sorted(
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, size, (spans, kept_bytes) in zip(docs, sizes, results)
    )
