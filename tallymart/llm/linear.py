"""Training-data sampling and scoring for linear models on hashed indicator features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm import tasks
from tallymart.llm.documents import select_id_and_text, deduplicate_by_id
from tallymart.llm.hashing import combine_hashes
from tallymart.workspace import WorkingTables

FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS


class SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format sorted by row."""

    height: int
    rows: np.ndarray
    features: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of feature weights for each row."""
        return np.bincount(self.rows, weights[self.features], self.height)

    def column_sums(self, row_weights: np.ndarray, width: int = FEATURES) -> np.ndarray:
        """Return the sum of row weights for each feature."""
        return np.bincount(self.features, row_weights[self.rows], width)


Featurizer = Callable[[pa.Array], SparseBinaryMatrix]


@dataclass(frozen=True)
class LinearModel:
    """Scores a text as the logistic function of its summed feature weights plus a bias.

    If ``squares`` (the squared feature scales) is set, the sum is first divided by the row's
    L2 norm.
    """

    featurize: Featurizer
    weights: np.ndarray
    bias: float
    squares: np.ndarray | None = None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probabilities for a batch of texts."""
        matrix = self.featurize(texts)
        margins = matrix.dot(self.weights)
        if self.squares is not None:
            margins = margins / compute_row_norms(matrix, self.squares)
        return logistic(margins + self.bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` in [0, 1], and ``predicted`` (1 if ``score >= 0.5``).

        A null or empty text is scored on the bias alone, and long texts are not truncated. Null and
        duplicate ids pass through. Other columns are ignored, and empty input gives empty output.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_batches(batches: tasks.Batches) -> tasks.Batches:
            for batch in tasks.slice_text_batches(batches):
                scores = broadcast_model.value.probabilities(batch["text"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        scored = tasks.map_batches(
            select_id_and_text(docs), score_batches, "doc_id long, score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class SampleLimit:
    """Limits on a training sample's row count and its total feature count across all texts.

    Rows are sampled in order of hashed id until either limit is reached. Texts are not truncated.
    """

    rows: int = 10_000
    features: int = 8_000_000


def draw_sample(
    docs: DataFrame, eligible: DataFrame, featurize: Featurizer, limit: SampleLimit
) -> tuple[SparseBinaryMatrix, np.ndarray]:
    """Return the features and boolean labels of a bounded, stratified sample of documents.

    ``eligible`` has ``doc_id`` and ``label``. Each label is capped at half of the limit, to leave
    room for the minority class. A document listed with both labels is sampled for each.
    """
    labels = eligible.select("doc_id", "label").distinct().join(docs, "doc_id", "semi")
    with WorkingTables() as working:
        labels = working.keep(labels.withColumn("draw", F.xxhash64("doc_id", "label")))
        sampled_labels = F.broadcast(
            working.keep(_keep_lowest_draws_per_label(labels, limit.rows // 2))
        )

        def featurize_batches(batches: tasks.Batches) -> tasks.Batches:
            for batch in tasks.slice_text_batches(batches):
                n_rows, rows, features = featurize(batch["text"])
                lists = tasks.to_list_array(
                    np.searchsorted(rows, np.arange(n_rows + 1)), features
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "features": lists})

        texts = deduplicate_by_id(
            select_id_and_text(docs).join(sampled_labels, "doc_id", "semi")
        )
        featurized = tasks.map_batches(
            texts, featurize_batches, "doc_id long, features array<int>"
        )
        featurized = working.keep(featurized.join(sampled_labels, "doc_id"))
        sample = (
            featurized.filter(_feature_budget_filter(featurized, limit.features // 2))
            .toArrow()
            .sort_by("draw")
        )

    offsets, features = tasks.unpack_lists(sample["features"].combine_chunks())
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), np.diff(offsets))
    return SparseBinaryMatrix(len(sample), rows, features), sample["label"].to_numpy()


def build_indicator_matrix(
    n_rows: int, *feature_groups: Sequence[np.ndarray]
) -> SparseBinaryMatrix:
    """Build a matrix from feature groups, each a pair of arrays: row indices and 64-bit hashes."""
    flat_indices = [
        rows << FEATURE_BITS
        | (combine_hashes(hashes, group_id) % np.uint64(FEATURES)).view(np.int64)
        for group_id, (rows, hashes) in enumerate(feature_groups)
    ]
    flat_indices = np.sort(np.concatenate(flat_indices))
    rows, features = np.divmod(
        flat_indices[tasks.mark_run_starts(flat_indices)], FEATURES
    )
    return SparseBinaryMatrix(n_rows, rows.astype(np.int32), features.astype(np.int32))


def compute_row_norms(
    matrix: SparseBinaryMatrix, squared_scales: np.ndarray
) -> np.ndarray:
    """Return the L2 norm of each scaled row, or 1 if it is zero."""
    norms = np.sqrt(matrix.dot(squared_scales))
    return np.where(norms > 0, norms, 1.0)


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflowing on large inputs."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def _keep_lowest_draws_per_label(labels: DataFrame, max_rows: int) -> DataFrame:
    """Keep the ``max_rows`` rows with the lowest ``draw`` hash for each label.

    Hashes are uniformly distributed, so only the rows below a cutoff need sorting.
    """
    counts = dict(labels.groupBy("label").count().collect())

    def sample_label(label: bool) -> DataFrame:
        fraction = (2 * max_rows + 100) / counts.get(label, 1)
        candidates = labels.filter(
            (labels.label == label) & (labels.draw <= 2.0**64 * (fraction - 0.5))
        )
        return candidates.orderBy("draw").limit(max_rows)

    return sample_label(True).union(sample_label(False))


def _feature_budget_filter(featurized: DataFrame, max_features: int) -> Column:
    """Build a filter that keeps rows in ``draw`` order, up to ``max_features`` per label."""
    sizes = featurized.select(
        "label", "draw", F.size("features").alias("size")
    ).collect()
    totals = {True: 0, False: 0}
    cutoffs = {True: None, False: None}
    for label, draw, size in sorted(sizes):
        totals[label] += size
        if totals[label] <= max_features:
            cutoffs[label] = draw
    return F.col("draw") <= F.when(F.col("label"), cutoffs[True]).otherwise(
        cutoffs[False]
    )
