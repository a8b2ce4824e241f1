"""Partition shingle sets into bounded-size tiles so that every similar pair shares a tile.

This module only generates candidates, with no false negatives. Witness counting and neighbourhood
building both rely on prefix filtering: if two sets share at least ``o`` tokens, then in any fixed
token order the first ``k`` shared tokens are among the first ``size - o + k`` of each set.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm import tasks
from tallymart.llm.hashing import build_shingle_sets

TILE_KEY = ("leader", "first_block", "second_block")

_POSTINGS_PER_TASK = 2_000_000
_SHINGLES_PER_BLOCK = 1 << 20
_OVERLAP_PER_WITNESS = 6
_MULTIPLE_SETS_KEY = -1


def hash_token_set(tokens: np.ndarray) -> int:
    """Return a non-negative hash of a token set."""
    return xxhash.xxh64_intdigest(tokens) >> 1


def min_required_witnesses(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return how many prefix tokens each set must share with other sets to have any match."""
    min_match_sizes = _min_overlap(sizes, threshold)
    return _witness_count(min_match_sizes, threshold)


def count_witnesses(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return an upper bound on the number of witnesses for each ``set_key``.

    A witness is a prefix token that also appears in another set's prefix. Most documents have no
    near duplicate, and this count prunes them without shuffling their sets. ``total_shingles`` is
    the total size of the sets.
    """
    n_postings = int(_prefix_length(np.array([total_shingles]), threshold)[0])
    buckets = tasks.estimate_task_count(texts, n_postings, _POSTINGS_PER_TASK)
    emit = partial(_emit_postings, width=width, threshold=threshold, buckets=buckets)
    # Sort so that a retried task sends each bucket the same data as the first attempt.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    postings = tasks.map_batches(
        sorted_texts, emit, "bucket int, tokens array<long>, keys array<long>"
    )
    partial_counts = tasks.map_groups(
        postings.repartitionById(buckets, "bucket"),
        ["bucket"],
        partial(_count_shared_tokens, buckets=buckets),
        "bucket int, keys array<long>, counts array<long>",
    )
    partitioned = partial_counts.repartitionById(buckets, "bucket")
    return tasks.map_groups(
        partitioned, ["bucket"], _sum_witness_counts, "set_key long, witnesses long"
    )


def build_neighbourhoods(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``leader``, ``set_id`` and ``size`` such that similar sets have a leader in common.

    A token's leader, the smallest id of the sets containing it, serves as a blocking key. Each set
    is assigned to the leaders of its prefix tokens. Rare tokens are ordered first, so a passage
    quoted by many documents does not put them in the same neighbourhood.
    """
    tokens = sets.select("set_id", F.explode("shingles").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("leader")
    )
    shared_tokens = tokens.join(
        token_stats.filter("holders > 1").hint("rebalance"), "token"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("leader")
    )
    return (
        shared_tokens.groupBy("set_id", "holders", "leader")
        .count()
        .withColumn("from_here_on", F.sum("count").over(frequency_window))
        .join(sets.select("set_id", "size"), "set_id")
        .filter(
            F.col("from_here_on") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select("leader", "set_id", "size")
        .distinct()
    )


def count_blocks(members: DataFrame, keys: Sequence[str], block_sets: int) -> DataFrame:
    """Group by ``keys`` and count each group's ``sets`` and the ``blocks`` needed to hold them."""
    blocks = F.greatest(F.count("*") / block_sets, F.sum("size") / _SHINGLES_PER_BLOCK)
    return members.groupBy(*keys).agg(
        F.count("*").alias("sets"), F.ceil(blocks).alias("blocks")
    )


def build_single_block_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return single-block tiles, which cover all pairs in neighbourhoods that fit in one block.

    Larger neighbourhoods are hash-partitioned into blocks twice, with different salts, to connect
    their near duplicates across blocks.
    """
    return (
        members.join(block_counts.filter("sets > 1"), "leader")
        .withColumn("deal", F.expr("explode(sequence(1L, least(blocks, 2L)))"))
        .selectExpr(
            "leader", "deal", "pmod(xxhash64(leader, deal, set_id), blocks)", "set_id"
        )
        .toDF(*TILE_KEY, "set_id")
    )


def build_block_pair_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Return two-block tiles, which cover all pairs except those within the same cluster.

    ``clan`` identifies a cluster of sets already known to be connected, and is null for all other
    sets. ``block_counts`` has the number of ``blocks`` per ``leader`` and ``clan``.
    """

    def hash_block(cluster_col: str, block_index: Column) -> Column:
        return F.xxhash64(F.isnull(cluster_col), cluster_col, block_index)

    own_counts = block_counts.selectExpr("struct(leader, clan) AS home", "blocks")
    other_counts = block_counts.selectExpr(
        "leader", "clan AS other_clan", "blocks AS other_blocks"
    )
    own_block = hash_block("clan", F.pmod(F.xxhash64("set_id"), "blocks"))
    other_block = hash_block("other_clan", F.col("other_block"))
    return (
        members.withColumn("home", F.struct("leader", "clan"))
        .join(own_counts, "home")
        .join(other_counts, "leader")
        .filter("clan IS NULL OR clan IS DISTINCT FROM other_clan")
        .withColumn("other_block", F.expr("explode(sequence(0L, other_blocks - 1))"))
        .select(
            "leader",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
            "set_id",
        )
        .toDF(*TILE_KEY, "set_id")
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _witness_count(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-_min_overlap(sizes, threshold) // _OVERLAP_PER_WITNESS)


def _prefix_length(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return sizes - _min_overlap(sizes, threshold) + _witness_count(sizes, threshold)


def _emit_postings(
    batches: tasks.Batches, width: int, threshold: Fraction, buckets: int
) -> tasks.Batches:
    """Emit each prefix token to its bucket, deduplicated within each batch.

    A token shared by several prefixes in the batch is already a witness for each of those sets.
    These witnesses are bucketed by set key instead, so a very common token does not cause skew.
    """
    for batch in tasks.slice_text_batches(batches):
        sets = {
            hash_token_set(tokens): tokens
            for tokens in build_shingle_sets(batch["text"], width)
        }
        lengths = _prefix_length(
            np.array([len(tokens) for tokens in sets.values()]), threshold
        )
        tokens = np.concatenate(
            [token_set[:length] for token_set, length in zip(sets.values(), lengths)]
        )
        tokens, keys, is_shared = _mark_shared_tokens(
            tokens, np.repeat(list(sets), lengths)
        )

        shared_tokens = np.unique(tokens[is_shared])
        bucket_ids = (
            np.concatenate([np.where(is_shared, keys, tokens), shared_tokens]) % buckets
        )
        tokens = np.concatenate(
            [np.where(is_shared, _MULTIPLE_SETS_KEY, tokens), shared_tokens]
        )
        keys = np.concatenate([keys, np.full(len(shared_tokens), _MULTIPLE_SETS_KEY)])
        yield _pack_by_bucket(bucket_ids, tokens=tokens, keys=keys)


def _count_shared_tokens(bucket: pa.RecordBatch, buckets: int) -> tasks.Batches:
    columns = (bucket[name].flatten().to_numpy() for name in ("tokens", "keys"))
    tokens, keys, is_shared = _mark_shared_tokens(*columns)
    matched_keys = keys[
        (is_shared | (tokens == _MULTIPLE_SETS_KEY)) & (keys != _MULTIPLE_SETS_KEY)
    ]
    keys, counts = np.unique(matched_keys, return_counts=True)
    yield _pack_by_bucket(keys % buckets, keys=keys, counts=counts)


def _sum_witness_counts(bucket: pa.RecordBatch) -> tasks.Batches:
    partial_counts = pa.table(
        {name: bucket[name].flatten() for name in ("keys", "counts")}
    )
    sums = partial_counts.group_by("keys", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    return (
        sums.select(["keys", "counts_sum"])
        .rename_columns(["set_key", "witnesses"])
        .to_batches()
    )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row of arrays per bucket, sorted by key for better compression."""
    order = np.lexsort((columns["keys"], buckets))
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    offsets = tasks.lengths_to_offsets(counts)
    lists = {
        name: tasks.to_list_array(offsets, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids.astype(np.int32), **lists})


def _mark_shared_tokens(
    tokens: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort postings by token, and flag those whose token has more than one distinct key."""
    order = np.argsort(tokens)
    tokens, keys = tokens[order], keys[order]
    is_run_start = tasks.mark_run_starts(tokens)
    run_ids = np.cumsum(is_run_start)
    is_shared = np.zeros(len(tokens) + 1, bool)
    is_shared[run_ids[tasks.mark_run_starts(keys) & ~is_run_start]] = True
    return tokens, keys, is_shared[run_ids]
