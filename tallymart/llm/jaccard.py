"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated to the smallest id. Candidate sets are
partitioned into tiles (``neighbourhoods``). In each tile a count-vector R-tree prunes pairs by
bounding their overlap, and the remaining pairs are verified on the full sets (``count_tree``).

``jaccard_components`` and ``jaccard_pairs`` handle edge cases the same way. A null text or one
without words has an empty set and matches nothing. Long texts are not truncated, and the threshold
is inclusive. Rows with a null ``doc_id`` are dropped. Duplicate ids are treated as one document,
using the text with the smallest hash. Other columns are ignored, and empty input gives empty
output.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote_identifiers
from tallymart.llm import neighbourhoods, tasks
from tallymart.llm.components import connected_components, with_component
from tallymart.llm.count_tree import CountTree
from tallymart.llm.documents import select_id_and_text, deduplicate_by_id
from tallymart.llm.hashing import build_shingle_sets
from tallymart.llm.neighbourhoods import TILE_KEY, count_blocks, build_block_pair_tiles
from tallymart.workspace import WorkingTables, materialize


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, without expanding exact duplicates into pairs.

    Attributes:
        members: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
        pairs: ``set_id``, a larger ``other_id`` and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_sets: int = 512
) -> DataFrame:
    """Group similar documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Args:
        width: The number of words in a shingle.
        threshold: The minimum similarity for a match, interpreted as a decimal number.
        block_sets: The approximate number of sets per block. It has no effect on the result.
    """
    ratio = _parse_threshold(threshold, width)
    with WorkingTables() as working:
        documents, sets, members = _prepare_candidate_sets(docs, width, ratio, working)
        counts = working.keep(count_blocks(members, ["leader"], block_sets))
        tiles = neighbourhoods.build_single_block_tiles(members, counts)
        merges = _find_component_merges(
            tiles, sets.withColumn("component_id", F.col("set_id")), ratio
        )
        components = connected_components(merges, working)

        # Finish multi-block neighbourhoods in a second pass, so connected pairs can be skipped.
        multi_block = counts.filter("blocks > 1")
        if not multi_block.isEmpty():
            pending = with_component(
                members.join(multi_block, "leader", "semi"), "set_id", components
            )
            clusters = working.keep(
                _label_large_components(working.keep(pending), block_sets)
            )
            cluster_counts = working.keep(
                count_blocks(clusters, ["leader", "clan"], block_sets)
            )
            tiles = with_component(
                build_block_pair_tiles(clusters, cluster_counts), "set_id", components
            )
            merges = components.union(_find_component_merges(tiles, sets, ratio))
            components = connected_components(merges, working)

        labelled = with_component(documents, "set_id", components)
        return materialize(labelled.select("doc_id", "n_shingles", "component_id"))


def jaccard_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_sets: int = 512
) -> SimilarPairs:
    """Return all similar pairs of distinct sets. Arguments are as for ``jaccard_components``.

    The number of pairs is quadratic in the size of a near-duplicate group, so prefer
    ``jaccard_components`` when only the groups are needed.
    """
    ratio = _parse_threshold(threshold, width)
    with WorkingTables() as working:
        documents, sets, members = _prepare_candidate_sets(docs, width, ratio, working)
        members = members.withColumn("clan", F.lit(None).cast("long"))
        counts = working.keep(count_blocks(members, ["leader", "clan"], block_sets))
        tiles = build_block_pair_tiles(members, counts.filter("sets > 1")).join(
            sets, "set_id"
        )
        pairs = tasks.map_groups(
            tiles.repartition(*TILE_KEY),
            TILE_KEY,
            partial(_find_pairs_in_tile, threshold=ratio),
            "set_id long, other_id long, similarity double",
        )
        return SimilarPairs(materialize(documents), materialize(pairs.distinct()))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each component."""
    representatives = jaccard_components(docs, width, threshold).filter(
        "doc_id = component_id"
    )
    return (
        deduplicate_by_id(docs)
        .join(representatives, "doc_id", "semi")
        .select(quote_identifiers(docs.columns))
    )


def _parse_threshold(threshold: float, width: int) -> Fraction:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the width at least 1"
        )
    return Fraction(str(threshold)).limit_denominator(10_000)


def _prepare_candidate_sets(
    docs: DataFrame, width: int, threshold: Fraction, working: WorkingTables
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each document's ``set_id``, the candidate sets, and their neighbourhoods."""
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    summaries = tasks.map_batches(
        texts.withColumn("text_hash", F.hash("text")),
        partial(_summarize_shingle_sets, width=width, threshold=threshold),
        "doc_id long, text_hash int, n_shingles long, set_key long, set_check long, needed long",
    )
    deduplicated = summaries.groupBy("doc_id").agg(F.min(F.struct("*")).alias("chosen"))
    summaries = working.keep(deduplicated.select("chosen.*"))

    key_cols = ["set_key", "set_check", "n_shingles", "needed"]
    distinct_sets = working.keep(
        summaries.filter("n_shingles > 0")
        .groupBy(key_cols)
        .agg(F.min("doc_id").alias("set_id"))
    )
    documents = summaries.join(distinct_sets, key_cols, "left").select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
    )

    total_shingles = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    witness_counts = neighbourhoods.count_witnesses(
        texts, width, threshold, total_shingles
    )
    candidates = distinct_sets.join(witness_counts, "set_key").filter(
        "witnesses >= needed"
    )
    candidates = working.keep(candidates.selectExpr("set_id AS doc_id"))
    sets = working.keep(
        tasks.map_batches(
            deduplicate_by_id(texts).join(candidates, "doc_id", "semi"),
            partial(_emit_shingle_sets, width=width),
            "set_id long, size long, shingles array<long>",
        )
    )
    return (
        documents,
        sets,
        working.keep(neighbourhoods.build_neighbourhoods(sets, threshold)),
    )


def _label_large_components(members: DataFrame, block_sets: int) -> DataFrame:
    """Set ``clan`` to the component id where it fills over half a block of its neighbourhood."""
    counts = count_blocks(members, ["leader", "component_id"], -(-block_sets // 2))
    clusters = counts.filter("blocks > 1").selectExpr(
        "leader", "component_id", "component_id AS clan"
    )
    return members.join(clusters.hint("rebalance"), ["leader", "component_id"], "left")


def _find_component_merges(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs of components that are connected by similar sets within a tile."""
    partitioned = tiles.join(sets, "set_id").repartition(*TILE_KEY)
    merge = partial(_merge_components_in_tile, threshold=threshold)
    return tasks.map_groups(partitioned, TILE_KEY, merge, "node long, component long")


def _summarize_shingle_sets(
    batches: tasks.Batches, width: int, threshold: Fraction
) -> tasks.Batches:
    for batch in tasks.slice_text_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        sizes = np.array([len(tokens) for tokens in sets], np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "set_key": [neighbourhoods.hash_token_set(tokens) for tokens in sets],
                "set_check": [xxhash.xxh3_64_intdigest(tokens) >> 1 for tokens in sets],
                "needed": neighbourhoods.min_required_witnesses(sizes, threshold),
            }
        )


def _emit_shingle_sets(batches: tasks.Batches, width: int) -> tasks.Batches:
    for batch in tasks.slice_text_batches(batches):
        sets = build_shingle_sets(batch["text"], width)
        sizes = np.array([len(tokens) for tokens in sets], np.int64)
        shingles = tasks.to_list_array(
            tasks.lengths_to_offsets(sizes), np.concatenate(sets)
        )
        yield pa.record_batch(
            {"set_id": batch["doc_id"], "size": sizes, "shingles": shingles}
        )


def _build_count_tree(tile: pa.RecordBatch, threshold: Fraction) -> CountTree:
    offsets, tokens = tasks.unpack_lists(tile["shingles"])
    return CountTree(np.split(tokens, offsets[1:-1]), threshold)


def _merge_components_in_tile(
    tile: pa.RecordBatch, threshold: Fraction
) -> tasks.Batches:
    old_labels = tile["component_id"].to_numpy()
    new_labels = _build_count_tree(tile, threshold).merge_labels(old_labels)
    changed = old_labels != new_labels
    yield pa.record_batch(
        {"node": old_labels[changed], "component": new_labels[changed]}
    )


def _find_pairs_in_tile(tile: pa.RecordBatch, threshold: Fraction) -> tasks.Batches:
    tile = tile.sort_by("set_id")
    if pairs := list(_build_count_tree(tile, threshold).similar_pairs()):
        left_idx, right_idx, similarity = map(np.array, zip(*pairs))
        ids = tile["set_id"].to_numpy()
        yield pa.record_batch(
            {
                "set_id": ids[left_idx],
                "other_id": ids[right_idx],
                "similarity": similarity,
            }
        )
