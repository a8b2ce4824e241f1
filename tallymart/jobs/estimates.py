"""Low-cost, approximate data profiling of the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNTERS,
    ID,
    SCORES,
    STATS,
    read_raw_rows,
)
from tallymart.operators.sketches import (
    find_frequent_values,
    estimate_distinct_counts,
    estimate_percentile_bounds,
)
from tallymart.operators.union import union_all, union_labelled


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every raw column."""
    profiles = {
        table.source: estimate_distinct_counts(read_raw_rows(spark, data_dir, name))
        for name, table in CATALOGUE.clean_tables.items()
    }
    return union_labelled(profiles, "source_table")


def approx_histogram_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 0 to 100 for votes, percentages and the six counters."""
    return union_all(
        [
            estimate_percentile_bounds(
                read_raw_rows(spark, data_dir, SCORES), ["votes", "percentage"]
            ),
            estimate_percentile_bounds(read_raw_rows(spark, data_dir, STATS), COUNTERS),
        ]
    )


def approx_common_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find IDs, scores and vote counts that occur in at least ``share`` of the vote extract's rows.

    These are the hot keys that could skew a pivot or join.
    """
    return find_frequent_values(
        read_raw_rows(spark, data_dir, SCORES), [*ID, "score", "votes"], share
    )
