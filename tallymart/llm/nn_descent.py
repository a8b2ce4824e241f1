"""Find near-duplicate vectors by refining a k-nearest-neighbour graph with NN-Descent.

1. Deduplicate identical vectors into a single node.
2. Hash nodes into cells with random-hyperplane LSH to initialize each node's neighbour list.
   Large cells are split into parts and compared pairwise, except for nodes deferred to step 5.
3. In each iteration, compare a node's forward and reverse neighbours with each other, since a
   neighbour's neighbour is likely a neighbour. A list that contains only links is saturated and
   doubles in capacity. Stop when an iteration finds no new link.
4. Audit recall by comparing a sample of nodes with all others. If recall is too low, seed another
   descent with new hyperplanes.
5. Take the edges that meet the cosine threshold as links. If a list is saturated at its maximum
   size, compare its whole component exactly with nearby vectors and merge it with adjacent
   components. Its links are then counted exactly too (``dense_groups``).
6. Audit the final link counts against the true counts for a fresh sample of nodes.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote
from tallymart.llm import cosine_cells, dense_groups, tasks
from tallymart.llm.components import connected_components, with_component
from tallymart.llm.hashing import combine_hashes
from tallymart.workspace import WorkingTables, materialize

_NODES_PER_CELL = 64
_SEED_MISS_PROBABILITY = 0.002
_MAX_HASH_TABLES = 64
_TILE_KEY = ("cell", "low", "high")


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building the nearest-neighbour graph.

    Attributes:
        threshold: The minimum cosine similarity for an edge to count as a link.
        list_size: The initial capacity of each node's neighbour list.
        max_list_size: The capacity at which a saturated list falls back to exact counting.
        block_nodes: The approximate maximum nodes per block. Two blocks are compared at a time.
        audit_nodes: The number of nodes the audit samples, broadcasts and compares with all others.
        min_recall: The minimum mean link recall over the audited nodes.
        max_descents: After this many descents a lower recall is reported and accepted.
    """

    threshold: float = 0.95
    list_size: int = 4
    max_list_size: int = 32
    block_nodes: int = 512
    audit_nodes: int = 1000
    min_recall: float = 0.99
    max_descents: int = 3


def find_near_duplicates(
    vectors: DataFrame, config: SearchConfig = SearchConfig(), within: str | None = None
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` by cosine similarity.

    The result has ``vec_id``; ``n_links``, the number of directly linked vectors; ``component_id``,
    the smallest id in the connected component; ``kept``, whether that equals ``vec_id``; and
    ``audit_recall``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different lengths are not compared. The threshold is inclusive. Rows with a null id
    are dropped, and duplicate ids keep the vector with the smallest hash. Other columns are
    ignored, and empty input returns an empty result.

    Args:
        within: A column whose values must be equal and not null for vectors to be compared.
    """
    with WorkingTables() as workspace:
        members, nodes = _deduplicate_vectors(vectors, within, workspace)
        graph = None
        for descent in range(max(config.max_descents, 1)):
            seed_edges = _build_seed_edges(
                _assign_lsh_cells(nodes, config, descent), nodes, config, workspace
            )
            graph = _run_nn_descent(
                workspace.keep(_merge_edges(graph, seed_edges, config)),
                nodes,
                config,
                workspace,
            )
            if (
                _estimate_graph_recall(graph, nodes, config, descent)
                >= config.min_recall
            ):
                break

        links = graph.filter(_is_link(config)).select("node", "neighbour")
        links = workspace.keep(
            links.union(links.select("neighbour", "node")).distinct()
        )
        components = connected_components(links, workspace)
        link_counts = workspace.keep(
            _count_links(nodes, links, components, config, workspace)
        )
        recall = _estimate_link_count_recall(link_counts, nodes, config, descent + 1)
        if recall < config.min_recall:
            warnings.warn(
                f"The audit found only {recall:.1%} of the links", stacklevel=2
            )

        labelled = members.join(
            link_counts.hint("rebalance"), "node", "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
        result_columns = {
            "kept": F.expr("vec_id = component_id"),
            "audit_recall": F.lit(recall),
        }
        return materialize(labelled.withColumns(result_columns))


def _is_link(config: SearchConfig) -> Column:
    return F.col("cosine") >= config.threshold


def _deduplicate_vectors(
    vectors: DataFrame, within: str | None, workspace: WorkingTables
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``node``, and each node's ``vector``, ``copies`` and ``space``.

    ``space`` is the blocking key: only nodes that share it are compared.
    """
    vector = F.col("embedding")
    group_key = F.col(quote(within)) if within else F.lit(0)
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = group_key.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.xxhash64(group_key, F.size(vector))).alias("space"),
        vector.alias("vector"),
    )
    # Use a pair of hashes as the join key so the join below does not shuffle the vectors.
    content_hash = F.expr("struct(xxhash64(space, vector), xxhash64(1, vector))")
    rows = rows.withColumn("content", content_hash)
    dedup_window = Window.partitionBy("vec_id").orderBy("content")
    rows = workspace.keep(
        rows.withColumn("rank", F.row_number().over(dedup_window)).filter("rank = 1")
    )

    grouped = rows.filter("space IS NOT NULL").groupBy("space", "content")
    nodes = workspace.keep(
        grouped.agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    members = rows.join(
        nodes.select("space", "content", "node"), ["space", "content"], "left"
    )
    return members.selectExpr("vec_id", "coalesce(node, vec_id) AS node"), nodes.drop(
        "content"
    )


def _assign_lsh_cells(nodes: DataFrame, config: SearchConfig, seed: int) -> DataFrame:
    """Return ``cell`` and ``node``, using enough hash tables that linked nodes likely collide."""
    space_sizes = nodes.groupBy("space").agg(F.count("*").alias("space_size"))
    bit_collision_prob = 1 - np.arccos(np.clip(config.threshold, 0, 1)) / np.pi

    def assign_cells(batches: tasks.Batches) -> tasks.Batches:
        for batch in batches:
            batch = batch.sort_by("space")
            for start, stop in tasks.iter_run_bounds(batch["space"].to_numpy()):
                yield _hash_to_cells(
                    batch.slice(start, stop - start), bit_collision_prob, seed
                )

    nodes_with_sizes = nodes.join(space_sizes.hint("rebalance"), "space")
    return tasks.map_batches(nodes_with_sizes, assign_cells, "cell long, node long")


def _hash_to_cells(
    batch: pa.RecordBatch, bit_collision_prob: float, seed: int
) -> pa.RecordBatch:
    num_bits = (batch["space_size"][0].as_py() // _NODES_PER_CELL).bit_length()
    miss_probs = (1 - bit_collision_prob**num_bits) ** np.arange(1, _MAX_HASH_TABLES)
    num_tables = 1 + np.count_nonzero(miss_probs > _SEED_MISS_PROBABILITY)

    vectors = cosine_cells.to_scaled_matrix(batch["vector"])
    hyperplanes = np.random.default_rng(seed).normal(
        size=(vectors.shape[1], num_tables * num_bits)
    )
    sign_bits = (vectors @ hyperplanes > 0).reshape(len(vectors), num_tables, num_bits)
    codes = sign_bits @ (1 << np.arange(num_bits)) * num_tables + np.arange(num_tables)
    cells = combine_hashes(
        batch["space"].to_numpy().view(np.uint64)[:, None], codes.view(np.uint64)
    )
    nodes = np.repeat(batch["node"].to_numpy(), num_tables)
    return pa.record_batch({"cell": cells.view(np.int64).ravel(), "node": nodes})


def _run_nn_descent(
    graph: DataFrame, nodes: DataFrame, config: SearchConfig, workspace: WorkingTables
) -> DataFrame:
    """Compare the neighbours of each node whose edges changed, until no new link is found.

    Lists saturated at the maximum size are skipped because their links are computed exactly later.
    """
    while True:
        endpoints = graph.filter("NOT is_full").selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (cell, node)", "is_new"
        )
        changed_cells = (
            endpoints.filter("is_new").select("cell").distinct().hint("rebalance")
        )
        cells = (
            endpoints.join(changed_cells, "cell", "semi")
            .select("cell", "node")
            .distinct()
        )
        graph = workspace.keep(
            _merge_edges(
                graph, _compare_within_cells(cells, nodes, config, workspace), config
            )
        )
        if graph.filter(F.col("is_new") & _is_link(config)).isEmpty():
            return graph


def _build_seed_edges(
    cells: DataFrame, nodes: DataFrame, config: SearchConfig, workspace: WorkingTables
) -> DataFrame:
    """Build the initial edges, like ``_compare_within_cells`` but pruning saturated nodes.

    A node already saturated within its own parts is not compared across parts. All its links are
    computed exactly later, where near-identical vectors need no pairwise comparison.
    """
    cell_parts = workspace.keep(_split_cells(workspace.keep(cells), config))
    diagonal_tiles = cell_parts.selectExpr(
        "cell", "part AS low", "part AS high", "node"
    )
    edges = workspace.keep(_select_best_edges(diagonal_tiles, nodes, config))
    oversized_cells = cell_parts.filter("parts > 1").select("cell", "node")
    if oversized_cells.isEmpty():
        return edges
    links = edges.filter(_is_link(config)).select("node", "neighbour").distinct()
    unsaturated = oversized_cells.join(
        _find_saturated_nodes(links, config), "node", "anti"
    )
    return edges.union(_compare_within_cells(unsaturated, nodes, config, workspace))


def _compare_within_cells(
    cells: DataFrame, nodes: DataFrame, config: SearchConfig, workspace: WorkingTables
) -> DataFrame:
    """Return the best edges among all node pairs in each cell, using one tile per pair of parts."""
    tiles = (
        _split_cells(workspace.keep(cells), config)
        .selectExpr("*", "explode(sequence(0L, parts - 1)) AS other")
        .filter("parts = 1 OR other != part")
        .selectExpr(
            "cell", "least(part, other) AS low", "greatest(part, other) AS high", "node"
        )
    )
    return _select_best_edges(tiles, nodes, config)


def _split_cells(cells: DataFrame, config: SearchConfig) -> DataFrame:
    """Add each cell's number of roughly block-sized ``parts``, and hash each node to a ``part``."""
    part_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / config.block_nodes).alias("parts")
    )
    return (
        cells.join(part_counts.filter("parts > 1").hint("rebalance"), "cell", "left")
        .fillna({"parts": 1})
        .withColumn("part", F.expr("pmod(xxhash64(cell, node), parts)"))
    )


def _select_best_edges(
    tiles: DataFrame, nodes: DataFrame, config: SearchConfig
) -> DataFrame:
    tile_vectors = tiles.join(nodes.select("node", "vector"), "node").repartition(
        *_TILE_KEY
    )
    find_neighbours = partial(
        cosine_cells.best_neighbours,
        threshold=config.threshold,
        list_size=config.list_size,
        max_list_size=config.max_list_size,
    )
    edge_schema = "node long, neighbour long, cosine double"
    return tasks.map_groups(tile_vectors, _TILE_KEY, find_neighbours, edge_schema)


def _merge_edges(
    graph: DataFrame | None, candidate_edges: DataFrame, config: SearchConfig
) -> DataFrame:
    """Merge candidates into the neighbour lists, doubling capacity until it exceeds the link count.

    Links tie in rank and are ordered by id, so the full lists of a dense group converge.
    """
    edges = candidate_edges.withColumn("is_new", F.lit(True))
    if graph is not None:
        edges = edges.union(graph.drop("is_full").withColumn("is_new", F.lit(False)))
    distinct_edges = edges.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.every("is_new").alias("is_new")
    )

    node_window = Window.partitionBy("node")
    rank_window = node_window.orderBy(
        F.least("cosine", F.lit(config.threshold)).desc(), "neighbour"
    )
    ranked = distinct_edges.withColumn("rank", F.row_number().over(rank_window))
    link_count = F.count_if(_is_link(config)).over(node_window)
    doublings = F.greatest(
        F.ceil(F.log2((link_count + 1) / config.list_size)), F.lit(0)
    )
    return (
        ranked.filter(F.col("rank") <= config.max_list_size)
        .withColumn("room", config.list_size * F.pow(2.0, doublings))
        .withColumn("is_full", link_count >= config.max_list_size)
        .filter("rank <= room")
        .drop("rank", "room")
    )


def _estimate_graph_recall(
    graph: DataFrame, nodes: DataFrame, config: SearchConfig, seed: int
) -> float:
    """Estimate the mean recall of the neighbour lists, capping true links at ``max_list_size``."""
    observed_counts = graph.filter(_is_link(config)).groupBy("node").count()
    expected_count = F.least(F.sum("links"), F.lit(config.max_list_size))
    return _compute_sample_recall(
        observed_counts,
        expected_count,
        nodes.withColumn("copies", F.expr("1L")),
        config,
        seed,
    )


def _estimate_link_count_recall(
    link_counts: DataFrame, nodes: DataFrame, config: SearchConfig, seed: int
) -> float:
    """Estimate the mean recall of the final link counts, excluding each node's own duplicates."""
    observed_counts = link_counts.selectExpr("node", "n_links - (copies - 1) AS count")
    return _compute_sample_recall(observed_counts, F.sum("links"), nodes, config, seed)


def _compute_sample_recall(
    observed_counts: DataFrame,
    expected_count: Column,
    nodes: DataFrame,
    config: SearchConfig,
    seed: int,
) -> float:
    """Return the mean ratio of observed ``count`` to ``expected_count`` over a sample of nodes.

    ``expected_count`` is an aggregate over each sampled node's true ``links``.
    """
    sample = (
        nodes.orderBy(F.xxhash64("node", F.lit(seed)))
        .limit(config.audit_nodes)
        .toArrow()
    )
    if not len(sample):
        return 1.0
    probes = sample.combine_chunks().to_batches()[0]
    count_probe_links = partial(
        cosine_cells.probe_links, probes=probes, threshold=config.threshold
    )
    true_counts = tasks.map_batches(nodes, count_probe_links, "node long, links long")
    joined_counts = (
        true_counts.groupBy("node")
        .agg(expected_count.alias("n"))
        .join(observed_counts, "node", "left")
    )
    return joined_counts.selectExpr(
        "coalesce(avg(least(coalesce(count, 0) / n, 1)), 1)"
    ).first()[0]


def _complete_components(
    nodes: DataFrame,
    links: DataFrame,
    components: DataFrame,
    config: SearchConfig,
    workspace: WorkingTables,
) -> tuple[DataFrame, DataFrame]:
    """Return all nodes with their ``component_id``, and those in components with a saturated list.

    Any link truncated from the lists starts in such a component, so one pass recovers them all.
    """
    saturated_nodes = _find_saturated_nodes(links, config)

    def select_dense_nodes(labelled: DataFrame) -> DataFrame:
        dense_components = (
            labelled.join(saturated_nodes, "node", "semi")
            .select("component_id")
            .distinct()
        )
        return workspace.keep(
            labelled.join(dense_components.hint("rebalance"), "component_id", "semi")
        )

    labelled = workspace.keep(with_component(nodes, "node", components))
    dense_nodes = select_dense_nodes(labelled)
    if dense_nodes.isEmpty():
        return labelled, dense_nodes
    component_edges = workspace.keep(
        dense_groups.find_adjacent_components(
            dense_nodes, labelled, config.threshold, config.block_nodes, workspace
        )
    )
    if component_edges.isEmpty():
        return labelled, dense_nodes
    subcomponents = labelled.withColumnRenamed("component_id", "piece")
    merged = with_component(
        subcomponents, "piece", connected_components(component_edges, workspace)
    )
    merged = workspace.keep(merged.drop("piece"))
    return merged, select_dense_nodes(merged)


def _find_saturated_nodes(links: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each ``node`` with at least ``max_list_size`` links. ``links`` must be distinct."""
    degrees = links.groupBy("node").count()
    return degrees.filter(F.col("count") >= config.max_list_size).select("node")


def _count_links(
    nodes: DataFrame,
    links: DataFrame,
    components: DataFrame,
    config: SearchConfig,
    workspace: WorkingTables,
) -> DataFrame:
    """Return each node's ``component_id`` and ``n_links``, counting every copy of a vector."""
    labelled, dense_nodes = _complete_components(
        nodes, links, components, config, workspace
    )
    exact_counts = dense_groups.count_links(
        dense_nodes, config.threshold, config.block_nodes, workspace
    )
    weights = nodes.selectExpr("node AS neighbour", "copies AS links")
    graph_counts = (
        links.join(dense_nodes, "node", "anti")
        .join(weights, "neighbour")
        .select("node", "links")
    )

    totals = (
        exact_counts.union(graph_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    return labelled.join(totals, "node", "left").selectExpr(
        "node", "component_id", "copies", "coalesce(links, 0) + copies - 1 AS n_links"
    )
