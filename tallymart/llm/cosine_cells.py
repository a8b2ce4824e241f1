"""Compute double-precision cosine similarities within a cell, a size-bounded group of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallymart.llm import tasks

_ROWS_PER_MATMUL = 256


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def iter_cosine_similarities(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of ``queries``, each with its cosine similarities to all ``candidates``."""
    candidate_sq_norms = np.einsum("ij,ij->i", candidates, candidates)
    for start in range(0, len(queries), _ROWS_PER_MATMUL):
        chunk = slice(start, start + _ROWS_PER_MATMUL)
        query_sq_norms = np.einsum("ij,ij->i", queries[chunk], queries[chunk])
        yield chunk, queries[chunk] @ candidates.T / np.sqrt(
            np.outer(query_sq_norms, candidate_sq_norms)
        )


def best_neighbours(
    cell: pa.RecordBatch, threshold: float, list_size: int, max_list_size: int
) -> tasks.Batches:
    """Yield each node's ``list_size`` nearest neighbours in the cell, plus any further matches.

    Matches at or above ``threshold`` rank equally. Each node gets at most ``max_list_size`` rows.
    """
    cell = cell.sort_by("node")
    nodes = cell["node"].to_numpy()
    matrix = to_scaled_matrix(cell["vector"])
    for chunk, cosines in iter_cosine_similarities(matrix, matrix):
        cosines[nodes[chunk, None] == nodes] = -np.inf
        order = np.argsort(-np.minimum(cosines, threshold), kind="stable")[
            :, :max_list_size
        ]
        top_cosines = np.take_along_axis(cosines, order, axis=1)
        in_top_k = (np.arange(top_cosines.shape[1]) < list_size) & (
            top_cosines > -np.inf
        )
        row_idx, rank = np.nonzero(in_top_k | (top_cosines >= threshold))
        yield pa.record_batch(
            {
                "node": nodes[chunk][row_idx],
                "neighbour": nodes[order[row_idx, rank]],
                "cosine": top_cosines[row_idx, rank],
            }
        )


def count_links(tile: pa.RecordBatch, threshold: float) -> tasks.Batches:
    """Yield the total ``copies`` of the other nodes matching each query (``asking``) row."""
    is_query = tile["asking"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return
    nodes = tile["node"].to_numpy()
    matrix = to_scaled_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()[~is_query]
    for chunk, cosines in iter_cosine_similarities(matrix[is_query], matrix[~is_query]):
        query_nodes = nodes[is_query][chunk]
        is_match = (cosines >= threshold) & (query_nodes[:, None] != nodes[~is_query])
        yield pa.record_batch({"node": query_nodes, "links": is_match @ copies})


def reached_rows(tile: pa.RecordBatch) -> tasks.Batches:
    """Yield each query component in a tile with its matching candidates from other components.

    A query (``asking``) row matches candidates with a similarity of at least its ``least_cosine``.
    """
    is_query = tile["asking"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return
    queries = tile.filter(is_query).sort_by("component_id")
    candidates = tile.filter(~is_query)
    query_components = queries["component_id"].to_numpy()
    candidate_components = candidates["component_id"].to_numpy()
    min_cosines = queries["least_cosine"].to_numpy()
    nodes = candidates["node"].to_numpy()
    for chunk, cosines in iter_cosine_similarities(
        to_scaled_matrix(queries["vector"]), to_scaled_matrix(candidates["vector"])
    ):
        is_match = (cosines >= min_cosines[chunk, None]) & (
            query_components[chunk, None] != candidate_components
        )
        run_starts = np.flatnonzero(tasks.mark_run_starts(query_components[chunk]))
        run_idx, match_idx = np.nonzero(np.logical_or.reduceat(is_match, run_starts))
        yield pa.record_batch(
            {
                "asker": query_components[chunk][run_starts[run_idx]],
                "node": nodes[match_idx],
                "component_id": candidate_components[match_idx],
            }
        )


def probe_links(
    batches: tasks.Batches, probes: pa.RecordBatch, threshold: float
) -> tasks.Batches:
    """Yield the total ``copies`` of each probe's matches in a partition, by brute-force search."""
    probe_nodes = probes["node"].to_numpy()
    probe_spaces = probes["space"].to_numpy()
    totals = np.zeros(len(probes), np.int64)
    for batch in batches:
        spaces = batch["space"].to_numpy()
        for space in np.intersect1d(spaces, probe_spaces):
            probe_idx = np.flatnonzero(probe_spaces == space)
            candidates = batch.filter(spaces == space)
            matrix = to_scaled_matrix(probes["vector"].take(probe_idx))
            for chunk, cosines in iter_cosine_similarities(
                matrix, to_scaled_matrix(candidates["vector"])
            ):
                not_self = (
                    probe_nodes[probe_idx[chunk], None] != candidates["node"].to_numpy()
                )
                is_match = (cosines >= threshold) & not_self
                totals[probe_idx[chunk]] += is_match @ candidates["copies"].to_numpy()
    yield pa.record_batch(
        {"node": probe_nodes[totals > 0], "links": totals[totals > 0]}
    )
