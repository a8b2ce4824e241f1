"""Histograms over a fixed list of numeric labels, stored as one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote, quote_identifiers

COUNTS = "counts"
TOTAL = "total_count"


def build_histograms(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    count_col: str,
    labels: Sequence[int],
) -> DataFrame:
    """Return one row per key with ``counts``, an array of counts by label, and ``total_count``."""
    sum_exprs = [
        f"sum(if({quote(label_col)} = {label}, {quote(count_col)}, 0))"
        for label in labels
    ]
    return df.groupBy(*quote_identifiers(keys)).agg(
        F.expr(f"array({', '.join(sum_exprs)}) AS {COUNTS}"),
        F.expr(f"{' + '.join(sum_exprs)} AS {TOTAL}"),
    )


def weighted_label_sum_sql(labels: Sequence[int]) -> str:
    """Return SQL for a histogram's sum of label times count, using doubles to avoid overflow."""
    return (
        "("
        + " + ".join(f"{label}D * {COUNTS}[{i}]" for i, label in enumerate(labels))
        + ")"
    )


def add_summary_statistics(
    histograms_df: DataFrame, labels: Sequence[int]
) -> DataFrame:
    """Add ``mean``, population ``stddev``, ``median`` and ``mode`` to non-empty histograms.

    ``labels`` must be in ascending order. The median is the lowest label whose cumulative count
    reaches half of the total. Ties for the mode resolve to the lowest label.
    """
    count_exprs = [f"{COUNTS}[{i}]" for i in range(len(labels))]
    sum_of_squares = " + ".join(
        f"{n} * ({label} - mean) * ({label} - mean)"
        for label, n in zip(labels, count_exprs)
    )
    median_cases = " ".join(
        f"WHEN {' + '.join(count_exprs[: i + 1])} >= {TOTAL} - {TOTAL} DIV 2 THEN {label}L"
        for i, label in enumerate(labels)
    )
    mode_cases = " ".join(
        f"WHEN {n} THEN {label}L" for label, n in zip(labels, count_exprs)
    )
    return (
        histograms_df.selectExpr(
            "*",
            f"{weighted_label_sum_sql(labels)} / {TOTAL} AS mean",
            f"array_max({COUNTS}) AS _peak",
        )
        .selectExpr(
            "*",
            f"if(_peak = {TOTAL}, 0D, sqrt(({sum_of_squares}) / {TOTAL})) AS stddev",
            f"CASE {median_cases} END AS median",
            f"CASE _peak {mode_cases} END AS mode",
        )
        .drop("_peak")
    )
