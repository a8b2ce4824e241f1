"""Build each title's history from its repeated polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs.extracts import (
    COUNTERS,
    ID,
    ROW_NO,
    SCORES,
    STATS,
    TITLES,
    read_cleaned_rows,
)
from tallymart.operators.timeline import (
    add_daily_changes,
    join_as_of,
    build_month_end_snapshots,
    build_version_history,
)


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each title's name, status and rating."""
    tracked_columns = ["anime_title", "status", "rating"]
    return build_version_history(
        read_cleaned_rows(spark, data_dir, TITLES),
        ID,
        tracked_columns,
        "load_date",
        ROW_NO,
    )


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each title's total audience between consecutive load dates."""
    changes = add_daily_changes(
        read_cleaned_rows(spark, data_dir, STATS), ID, "total", "load_date", ROW_NO
    )
    return changes.withColumnRenamed("change", "total_change")


def month_end_snapshots(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = dt.date(2022, 1, 1),
    last_month: dt.date = dt.date(2022, 6, 1),
) -> DataFrame:
    """Return each title's latest counters as of every month end in the given range."""
    stats = read_cleaned_rows(spark, data_dir, STATS)
    snapshots = build_month_end_snapshots(
        stats, ID, "load_date", ROW_NO, first_month, last_month
    )
    return snapshots.select(*ID, "month_end", "load_date", *COUNTERS)


def votes_with_stats_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vote row to the title's latest audience total on or before its load date."""
    votes = read_cleaned_rows(spark, data_dir, SCORES).drop("percentage")
    audience = read_cleaned_rows(spark, data_dir, STATS).selectExpr(
        *ID, "load_date", "row_no AS stats_row_no", "load_date AS stats_date", "total"
    )
    return join_as_of(votes, audience, ID, "load_date", ROW_NO, "stats_row_no")
