"""Approximate statistics. Each task builds fixed-size sketches, so no input rows are shuffled."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallymart.functions.quoting import literal, quote


def estimate_distinct_counts(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact row and null counts and an estimated distinct count for every column.

    The HyperLogLog sketch has ``2 ** precision`` registers; the default has a standard error
    under 1%.
    """

    # Hash first to support all types and to count empty strings, which the sketch would skip.
    def build_metrics_sql(column: str) -> str:
        sketch_sql = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {precision})"
        return f"""count(1) AS row_count,
                   count(1) - count({column}) AS null_count,
                   least(hll_sketch_estimate({sketch_sql}), count({column})) AS distinct_estimate"""

    return _aggregate_per_column(df, df.columns, build_metrics_sql)


def estimate_percentile_bounds(
    df: DataFrame,
    columns: Sequence[str],
    buckets: int = 100,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the ``buckets + 1`` bounds that divide each column into equal-frequency buckets.

    Each bound is a value of the column within ``rank_error`` of the target rank. The first and last
    are the exact minimum and maximum.
    """
    quantiles_sql = ", ".join(f"{i / buckets}D" for i in range(buckets + 1))
    accuracy = math.ceil(1 / rank_error)

    def build_metrics_sql(column: str) -> str:
        value_sql = f"CAST({column} AS DOUBLE)"
        return f"""count({column}) AS value_count, min({value_sql}) AS lowest, max({value_sql}) AS highest,
                   percentile_approx({value_sql}, array({quantiles_sql}), {accuracy}) AS cuts"""

    return (
        _aggregate_per_column(df, columns, build_metrics_sql)
        .selectExpr("*", f"explode(sequence(0, {buckets})) AS percentile_no")
        .selectExpr(
            "column_name",
            "percentile_no",
            "value_count",
            f"""CASE percentile_no WHEN 0 THEN lowest WHEN {buckets} THEN highest
                ELSE get(cuts, percentile_no) END AS bound_value""",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's non-null values that occur in at least a ``support`` fraction of rows.

    The count error is below ``support / 4`` of the row count, so values with a frequency as low as
    ``support / 2`` may also be returned. All columns must have the same type.
    """
    top_k = math.ceil(2 / support) + 1
    max_items_tracked = math.ceil(20 / support)

    def build_metrics_sql(column: str) -> str:
        return f"count(1) AS rows, approx_top_k({column}, {top_k}, {max_items_tracked}) AS commonest"

    return (
        _aggregate_per_column(df, columns, build_metrics_sql)
        .selectExpr(
            "column_name", "rows", "inline(commonest) AS (common_value, count_estimate)"
        )
        .filter(
            f"common_value IS NOT NULL AND count_estimate >= rows * {0.75 * support}D"
        )
        .drop("rows")
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_metrics_sql: Callable[[str], str]
) -> DataFrame:
    """Aggregate all columns in a single pass and return one row of metrics per column."""
    structs_sql = ", ".join(
        f"struct({literal(name)} AS column_name, {build_metrics_sql(quote(name))})"
        for name in columns
    )
    return df.selectExpr(f"array({structs_sql}) AS figures").selectExpr(
        "inline(figures)"
    )
