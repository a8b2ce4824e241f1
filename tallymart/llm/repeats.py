"""Remove long duplicate substrings from a corpus using a distributed sparse suffix array.

1. Each task extracts the suffixes at the anchors of its texts (``anchors``), with the preceding
   bytes their windows cover. It buckets them by head and sorts each bucket into front-coded runs.
2. The runs are shuffled, and a loser tree merges each bucket's runs into a partition of the suffix
   array, with the longest common prefix (LCP) of adjacent suffixes (``suffix_runs``).
3. Two windows are equal if and only if their suffixes match up to the window's end and their
   preceding bytes match back to its start. Hashes only select anchors and buckets; every match is
   an exact byte comparison.

To limit skew, a segment with a hot head is split into one suffix per window, each bucketed by a
hash of the whole window.
"""

from __future__ import annotations

import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm import anchors, tasks
from tallymart.llm.documents import ROW_KEY, let, row_key, join_document_results
from tallymart.llm.suffix_runs import Run, Suffix, merge_runs, pack_run, unpack_run
from tallymart.workspace import materialize, materialized

MAX_HOT_PREFIXES = 100_000

_SUFFIXES_PER_SORT = 100_000
_SUFFIXES_PER_BUCKET = 200_000
_SUFFIXES_PER_COMPARISON = 8192
_SEGMENTS_PER_SAMPLE = 32

# Each segment's bytes and metadata: head, anchor offset, the two row key fields and start offset.
_Segments = Iterator[tuple[bytes, tuple[int, int, int, int, int]]]


class _BucketLayout(NamedTuple):
    """How suffixes are partitioned into buckets. Affects load balance, never the result."""

    window: int
    buckets: int
    crowded_heads: frozenset[int]


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that occurs at least twice.

    All occurrences are removed. They may overlap or be in the same document, but never cross
    document boundaries. Every row is returned with these columns added or replaced:

    - ``removed_spans``: the ``start`` and ``end`` offsets of the maximal removed spans, in order;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes as text, with U+FFFD for partially removed characters.

    Null text is treated as empty, and long texts are not truncated. Ids may be null or duplicated:
    every row is a separate document, so a duplicate row counts as repeated text. Empty input
    returns an empty result.
    """
    if not anchors.SHORTEST_WINDOW <= min_bytes <= anchors.LONGEST_WINDOW:
        raise ValueError(
            f"min_bytes must be {anchors.SHORTEST_WINDOW} to {anchors.LONGEST_WINDOW}"
        )
    texts = docs.filter(F.octet_length("text") >= min_bytes).select(*row_key(), "text")
    layout = _plan_bucket_layout(texts, min_bytes)

    # Sort for determinism, so a retried task sends each bucket the same data as its first attempt.
    runs = tasks.map_batches(
        texts.sortWithinPartitions(*ROW_KEY),
        partial(_sort_into_runs, layout=layout),
        "bucket int, run binary, spans binary",
    )
    spans = tasks.map_groups(
        runs.repartitionById(layout.buckets, "bucket"),
        ["bucket"],
        partial(_merge_bucket, window=min_bytes),
        "key_id long, key_text long, start long, end long",
    )
    return join_document_results(
        docs, materialize(_collect_maximal_spans(spans)), _build_span_removal_columns
    )


def _plan_bucket_layout(texts: DataFrame, window: int) -> _BucketLayout:
    """Size the buckets and detect hot heads, whose distinct segments would fill half a bucket."""

    def estimate_bucket_count(num_samples: int) -> int:
        return tasks.estimate_task_count(
            texts, num_samples * _SEGMENTS_PER_SAMPLE, _SUFFIXES_PER_BUCKET
        )

    samples = tasks.map_batches(
        texts, partial(_sample_segments, window=window), "head long, segment long"
    )
    with materialized(samples.distinct().groupBy("head").count()) as head_counts:
        total = head_counts.agg(F.sum("count")).first()[0] or 0
        hot_threshold = max(
            total / min(2 * estimate_bucket_count(total), MAX_HOT_PREFIXES),
            _SEGMENTS_PER_SAMPLE,
        )
        hot_head_counts = dict(
            head_counts.filter(F.col("count") > hot_threshold).collect()
        )
    extra_suffixes = sum(hot_head_counts.values()) * window // 2
    return _BucketLayout(
        window,
        estimate_bucket_count(total + extra_suffixes),
        frozenset(hot_head_counts),
    )


def _sample_segments(batches: tasks.Batches, window: int) -> tasks.Batches:
    """Sample one in ``_SEGMENTS_PER_SAMPLE`` segments and yield their heads and content hashes."""
    for batch in tasks.slice_text_batches(batches):
        offsets, content = tasks.unpack_texts(batch["text"])
        rng = np.random.default_rng(len(content))
        heads = []
        hashes = []
        for segments in anchors.find_segments(content, offsets, window):
            is_sampled = (
                rng.integers(_SEGMENTS_PER_SAMPLE, size=len(segments.heads)) == 0
            )
            for i in np.flatnonzero(is_sampled):
                heads.append(segments.heads[i])
                hashes.append(
                    zlib.crc32(content[segments.starts[i] : segments.ends[i]])
                )
        yield pa.record_batch(
            [*np.array([heads, hashes], np.int64)], ["head", "segment"]
        )


def _iter_segments(batches: tasks.Batches, window: int) -> _Segments:
    for batch in tasks.slice_text_batches(batches):
        offsets, content = tasks.unpack_texts(batch["text"])
        keys = [batch[name].to_numpy() for name in ROW_KEY]
        for segments in anchors.find_segments(content, offsets, window):
            bounds = zip(segments.starts.tolist(), segments.ends.tolist())
            metadata = [
                segments.heads,
                segments.anchors - segments.starts,
                *(key[segments.owners] for key in keys),
                segments.starts - offsets[segments.owners],
            ]
            segment_bytes = (content[start:end] for start, end in bounds)
            yield from zip(
                segment_bytes, zip(*(column.tolist() for column in metadata))
            )


def _sort_into_runs(batches: tasks.Batches, layout: _BucketLayout) -> tasks.Batches:
    duplicate_spans = array("q")
    segments = _deduplicate_segments(
        _iter_segments(batches, layout.window), duplicate_spans
    )
    if layout.crowded_heads:
        segments = _deduplicate_segments(
            _split_hot_segments(segments, layout), duplicate_spans
        )

    while True:
        suffixes_by_bucket = defaultdict(list)
        for segment, (head, anchor, *location) in islice(segments, _SUFFIXES_PER_SORT):
            suffixes_by_bucket[head % layout.buckets].append(
                (segment[anchor:], segment[:anchor], *location)
            )
        if not suffixes_by_bucket:
            break
        yield _build_shuffle_batch(
            list(suffixes_by_bucket), runs=[*map(pack_run, suffixes_by_bucket.values())]
        )
    if duplicate_spans:
        spans = _merge_spans(np.reshape(duplicate_spans, (-1, 4))).tobytes()
        yield _build_shuffle_batch([zlib.crc32(spans) % layout.buckets], spans=[spans])


def _deduplicate_segments(segments: _Segments, duplicate_spans: array) -> _Segments:
    """Deduplicate segments, adding every occurrence of a repeated one to ``duplicate_spans``.

    Segments that have not recurred recently are evicted from the cache, which only adds merge work.
    """
    first_seen, recurring = {}, {}
    for count, (segment, metadata) in enumerate(segments, start=1):
        first_metadata = first_seen.setdefault(segment, metadata)
        if first_metadata is metadata:
            yield segment, metadata
        else:
            recurring[segment] = first_metadata
            for _, _, key_id, key_text, start in (first_metadata, metadata):
                duplicate_spans.extend((key_id, key_text, start, start + len(segment)))
        if count % _SUFFIXES_PER_SORT == 0:
            first_seen, recurring = recurring, {}
            duplicate_spans[:] = array(
                "q", _merge_spans(np.reshape(duplicate_spans, (-1, 4))).tobytes()
            )


def _split_hot_segments(segments: _Segments, layout: _BucketLayout) -> _Segments:
    """Split each segment with a hot head into its windows, each anchored at its start."""
    for segment, metadata in segments:
        head, _, key_id, key_text, start = metadata
        if head not in layout.crowded_heads:
            yield segment, metadata
            continue
        for offset in range(len(segment) - layout.window + 1):
            window = segment[offset : offset + layout.window]
            yield window, (zlib.crc32(window), 0, key_id, key_text, start + offset)


def _build_shuffle_batch(
    buckets: list[int],
    runs: list[bytes] | None = None,
    spans: list[bytes] | None = None,
) -> pa.RecordBatch:
    """Build shuffle rows that hold either runs to merge or spans to pass through."""
    nulls = [None] * len(buckets)
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "run": pa.array(runs or nulls, pa.binary()),
            "spans": pa.array(spans or nulls, pa.binary()),
        }
    )


def _merge_bucket(bucket: pa.RecordBatch, window: int) -> tasks.Batches:
    def to_batch(spans: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([*spans.T.copy()], [*ROW_KEY, "start", "end"])

    for duplicate_spans in bucket["spans"].drop_null():
        yield to_batch(np.frombuffer(duplicate_spans.as_py(), np.int64).reshape(-1, 4))
    merged_run = merge_runs(
        [unpack_run(run.as_buffer()) for run in bucket["run"].drop_null()]
    )
    for lcps, suffixes in _iter_shared_prefix_suffixes(
        merged_run, anchors.head_length(window)
    ):
        yield to_batch(
            _merge_spans(_find_repeated_spans(np.array(lcps), suffixes, window))
        )


def _iter_shared_prefix_suffixes(
    merged_run: Run, head_length: int
) -> Iterator[tuple[list[int], list[Suffix]]]:
    """Yield chunks of the LCP and suffix arrays, skipping suffixes with a unique head."""
    lcps, suffixes, pending = [], [], None
    for lcp, suffix in merged_run:
        if lcp < head_length:
            pending = suffix
            if len(suffixes) >= _SUFFIXES_PER_COMPARISON:
                yield lcps, suffixes
                lcps, suffixes = [], []
            continue
        if pending:
            lcps.append(0)
            suffixes.append(pending)
            pending = None
        lcps.append(lcp)
        suffixes.append(suffix)
    if suffixes:
        yield lcps, suffixes


def _find_repeated_spans(
    lcps: np.ndarray, suffixes: list[Suffix], window: int
) -> np.ndarray:
    """Return the row key, start and end of the span covered by each suffix's repeated windows.

    A window starting ``lookback`` bytes before an anchor is identified by two numbers: its group of
    suffixes that share ``window - lookback`` bytes, and the rank of its ``lookback`` preceding bytes.
    """
    keys, contexts, *locations = zip(*suffixes)
    count = len(keys)
    min_lookback = window - np.fromiter(map(len, keys), np.int64, count)
    max_lookback = np.fromiter(map(len, contexts), np.int64, count)
    order, context_lcps = _sort_reversed_contexts(contexts, int(max_lookback.max()))

    max_match_lookback = np.full(count, -1)
    min_match_lookback = np.full(count, window)
    for lookback in range(int(min_lookback.min()), int(max_lookback.max()) + 1):
        has_window = ((min_lookback <= lookback) & (lookback <= max_lookback))[order]
        candidates = order[has_window]
        suffix_groups = np.cumsum(lcps < window - lookback)[candidates]
        context_ranks = np.cumsum(context_lcps < lookback)[has_window]
        repeated = candidates[
            _find_duplicate_indices(context_ranks * (count + 1) + suffix_groups)
        ]
        max_match_lookback[repeated] = lookback
        min_match_lookback[repeated] = np.minimum(
            min_match_lookback[repeated], lookback
        )

    key_id, key_text, start = np.array(locations, np.int64)
    anchor = start + max_lookback
    spans = np.column_stack(
        [
            key_id,
            key_text,
            anchor - max_match_lookback,
            anchor - min_match_lookback + window,
        ]
    )
    return spans[max_match_lookback >= 0]


def _sort_reversed_contexts(
    contexts: tuple[bytes, ...], max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and LCP array of the reversed contexts."""
    width = max_length + 1
    reversed_contexts = np.array([context[::-1] for context in contexts], f"S{width}")
    order = np.argsort(reversed_contexts, kind="stable")
    byte_matrix = reversed_contexts[order].view(np.uint8).reshape(-1, width)
    mismatches = byte_matrix[1:] != byte_matrix[:-1]
    mismatches[:, -1] = True
    return order, np.append(0, mismatches.argmax(axis=1))


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all values that occur more than once."""
    order = np.argsort(values, kind="stable")
    is_run_start = tasks.mark_run_starts(values[order])
    return order[~(is_run_start & np.roll(is_run_start, -1))]


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per document. Each row holds a row key, start and end."""
    spans = spans[np.lexsort(spans.T[2::-1])]
    key_id, key_text, start, end = spans.T
    doc_offset = np.cumsum(tasks.mark_run_starts(key_id, key_text)) << 32
    running_max_end = np.maximum.accumulate(doc_offset + end)
    group_starts = np.flatnonzero(
        doc_offset + start > np.append(0, running_max_end)[:-1]
    )
    return np.column_stack(
        [spans[group_starts, :3], np.maximum.reduceat(end, group_starts)]
    )


def _collect_maximal_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_spans = spans.withColumn(
        "after_gap", F.col("start") > prev_max_end
    ).withColumn("number", F.count_if("after_gap").over(doc_window))
    merged_span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        numbered_spans.groupBy(*ROW_KEY, "number")
        .agg(merged_span.alias("span"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _build_span_removal_columns(finding: Column) -> dict[str, Column]:
    spans = F.coalesce(finding["spans"], F.array())

    def remove_spans(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        parts = F.zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "")

    remaining_text = let(F.coalesce("text", F.lit("")).cast("binary"), remove_spans)
    return {
        "removed_spans": spans,
        "kept_bytes": remaining_text.cast("binary"),
        "kept_text": F.make_valid_utf8(remaining_text),
    }
