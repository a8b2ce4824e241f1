"""Compute exact link counts for groups of vectors with too many links to materialize.

A group's core is the vectors within half the threshold angle of its centroid. By the triangle
inequality they all link with each other, so a sum gives their link counts and a group of
near-duplicates takes linear time. Only pairs involving a non-core (rim) vector are compared, in
tiles of two blocks. The choice of centroid affects only the cost, never the counts.

By the same inequality, an outside vector can link with a member only if it lies within the group's
radius plus the threshold angle of the centroid. Each such candidate is compared with every member.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm import cosine_cells, tasks
from tallymart.workspace import WorkingTables

_COMPONENT_COLUMN = "component_id"
_TILE_KEY = (_COMPONENT_COLUMN, "row", "column")

# Far larger than any rounding error, so borderline pairs are always compared explicitly in tiles.
_COSINE_MARGIN = 1e-9


def count_links(
    members: DataFrame,
    threshold: float,
    block_nodes: int,
    working_tables: WorkingTables,
) -> DataFrame:
    """Return partial ``links`` counts that sum, per ``node``, to the copies of its linked nodes.

    ``members`` has ``component_id``, ``node``, ``copies`` and a finite, non-zero ``vector``.
    """
    flagged = working_tables.keep(_with_core_flag(members, threshold, block_nodes))
    group_stats = working_tables.keep(_summarize_groups(flagged, block_nodes))
    with_stats = flagged.join(group_stats, _COMPONENT_COLUMN)
    core_links = with_stats.filter("in_core").selectExpr(
        "node", "core_copies - copies AS links"
    )
    count_tile_links = partial(cosine_cells.count_links, threshold=threshold)
    tiles = _assign_tiles(with_stats).repartition(*_TILE_KEY)
    return tasks.map_groups(
        tiles, _TILE_KEY, count_tile_links, "node long, links long"
    ).union(core_links)


def find_adjacent_components(
    members: DataFrame,
    nodes: DataFrame,
    threshold: float,
    block_nodes: int,
    working_tables: WorkingTables,
) -> DataFrame:
    """Return id pairs of a component in ``members`` and another component linked to it.

    Both DataFrames have ``component_id``, ``node``, ``vector`` and ``space``. Nodes link only
    within the same ``space``.
    """
    balls = working_tables.keep(
        _compute_bounding_balls(members, threshold, block_nodes, working_tables)
    )
    candidates = _pair_blocks_by_key(balls, nodes, "space", block_nodes)
    candidates = working_tables.keep(
        candidates.join(nodes.select("node", "vector"), "node")
    )
    queries = members.withColumns(
        {"asker": F.col(_COMPONENT_COLUMN), "least_cosine": F.lit(float(threshold))}
    )
    return (
        _pair_blocks_by_key(queries, candidates, "asker", block_nodes)
        .select("asker", _COMPONENT_COLUMN)
        .distinct()
    )


def _compute_bounding_balls(
    members: DataFrame,
    threshold: float,
    block_nodes: int,
    working_tables: WorkingTables,
) -> DataFrame:
    """Return each group's centroid as a node, with the ``least_cosine`` a candidate must meet."""
    centroids = working_tables.keep(_compute_centroids(members, block_nodes))
    min_cosine = F.greatest(F.min("to_centre") - _COSINE_MARGIN, F.lit(-1.0))
    search_radius = F.least(
        F.acos(min_cosine) + _cosine_to_angle(threshold - _COSINE_MARGIN),
        F.lit(math.pi),
    )
    return (
        _with_cosine_to_centroid(members, centroids)
        .groupBy(_COMPONENT_COLUMN, "space")
        .agg((F.cos(search_radius) - _COSINE_MARGIN).alias("least_cosine"))
        .join(centroids.withColumnRenamed("centre", "vector"), _COMPONENT_COLUMN)
        .withColumn("node", F.col(_COMPONENT_COLUMN))
    )


def _pair_blocks_by_key(
    queries: DataFrame, candidates: DataFrame, key: str, block_nodes: int
) -> DataFrame:
    """Find matches by comparing every query block with every candidate block of equal ``key``."""

    def count_blocks(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / block_nodes).alias(alias))

    grid = (
        count_blocks(queries, "rows")
        .join(count_blocks(candidates, "columns"), key)
        .hint("rebalance")
    )

    def replicate_to_tiles(df: DataFrame, is_query: bool) -> DataFrame:
        hash_axis, replica_axis = ("row", "column") if is_query else ("column", "row")
        return df.join(grid, key).select(
            key,
            F.pmod(F.xxhash64("node"), F.col(f"{hash_axis}s")).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)).alias(
                replica_axis
            ),
            F.lit(is_query).alias("asking"),
            F.col("vector").cast("array<double>"),
            (F.col("least_cosine") if is_query else F.lit(None)).alias("least_cosine"),
            _COMPONENT_COLUMN,
            "node",
        )

    tile_key = (key, "row", "column")
    tiles = (
        replicate_to_tiles(queries, True)
        .unionByName(replicate_to_tiles(candidates, False))
        .repartition(*tile_key)
    )
    schema = f"asker long, node long, {_COMPONENT_COLUMN} long"
    return tasks.map_groups(tiles, tile_key, cosine_cells.reached_rows, schema)


def _cosine_to_angle(cosine: float) -> float:
    return math.acos(min(max(cosine, -1), 1))


def _with_core_flag(
    members: DataFrame, threshold: float, block_nodes: int
) -> DataFrame:
    """Add ``in_core``, true for vectors within half the threshold angle of their centroid."""
    min_cosine = math.cos(_cosine_to_angle(threshold) / 2) + _COSINE_MARGIN
    scored = _with_cosine_to_centroid(members, _compute_centroids(members, block_nodes))
    return scored.withColumn("in_core", F.col("to_centre") >= min_cosine).drop(
        "to_centre"
    )


def _compute_centroids(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return each group's ``centre``, the mean direction of a sample of about one block."""
    sizes = members.groupBy(_COMPONENT_COLUMN).agg(
        F.ceil(F.count("*") / block_nodes).alias("blocks"), F.min("node").alias("first")
    )
    sample = members.join(sizes.hint("rebalance"), _COMPONENT_COLUMN).filter(
        "pmod(xxhash64(node), blocks) = pmod(xxhash64(first), blocks)"
    )
    partitioned = sample.select(_COMPONENT_COLUMN, "vector").repartition(
        _COMPONENT_COLUMN
    )
    return tasks.map_groups(
        partitioned,
        [_COMPONENT_COLUMN],
        _compute_block_centroid,
        f"{_COMPONENT_COLUMN} long, centre array<double>",
    )


def _with_cosine_to_centroid(members: DataFrame, centroids: DataFrame) -> DataFrame:
    joined = members.join(centroids.hint("rebalance"), _COMPONENT_COLUMN)
    schema = f"{joined.drop('centre').schema.toDDL()}, to_centre double"
    return tasks.map_batches(joined, _compute_centroid_cosines, schema)


def _summarize_groups(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return each group's total core copies and its numbers of rim and core blocks."""
    in_core = F.col("in_core")
    return members.groupBy(_COMPONENT_COLUMN).agg(
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if(~in_core) / block_nodes).alias("rim_blocks"),
        F.ceil(F.count_if(in_core) / block_nodes).alias("core_blocks"),
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each node as a query in its block's tile row and as a candidate in its column.

    Rim blocks are numbered first and pair with all blocks. Core blocks pair only with rim blocks.
    """
    own_block = (
        "if(in_core, rim_blocks + pmod(draw, core_blocks), pmod(draw, rim_blocks))"
    )
    other_block = "explode(sequence(0L, rim_blocks + if(in_core, 0, core_blocks) - 1))"
    return (
        members.filter("rim_blocks > 0")
        .withColumn("draw", F.xxhash64("node"))
        .selectExpr("*", f"{own_block} AS own", f"{other_block} AS other")
        .selectExpr(
            "*",
            "stack(2, own, other, true, other, own, false) AS (row, column, asking)",
        )
        .select(*_TILE_KEY, "asking", "node", "copies", "vector")
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = cosine_cells.to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_block_centroid(block: pa.RecordBatch) -> tasks.Batches:
    unit_vectors = _normalize_vectors(block["vector"])
    total = unit_vectors.sum(axis=0)
    norm = np.linalg.norm(total)
    centroid = total / norm if norm > _COSINE_MARGIN else unit_vectors[0]
    yield pa.record_batch(
        {_COMPONENT_COLUMN: block[_COMPONENT_COLUMN][:1], "centre": [centroid]}
    )


def _compute_centroid_cosines(batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        batch = batch.sort_by(_COMPONENT_COLUMN)
        cosines = np.zeros(len(batch))
        for start, stop in tasks.iter_run_bounds(batch[_COMPONENT_COLUMN].to_numpy()):
            centroid = batch["centre"][start].values.to_numpy()
            cosines[start:stop] = (
                _normalize_vectors(batch["vector"][start:stop]) @ centroid
            )
        yield batch.drop_columns("centre").append_column("to_centre", pa.array(cosines))
