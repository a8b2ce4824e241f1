"""Analytical reports on the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, create_literal_df
from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNTERS,
    EXTRACT_DAY,
    ID,
    SCORE_LABELS,
    STATS,
    TITLES,
    read_latest_rows_with_id,
    build_vote_histograms,
)
from tallymart.operators.calendar import count_per_month, count_periods_per_day
from tallymart.operators.histograms import TOTAL, add_summary_statistics
from tallymart.operators.profile import correlations
from tallymart.operators.union import union_all


def vote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, stddev, median and mode of each title's votes, plus its listed score."""
    return (
        add_summary_statistics(build_vote_histograms(spark, data_dir), SCORE_LABELS)
        .join(
            read_latest_rows_with_id(spark, data_dir, TITLES, ["score"]),
            list(ID),
            "left",
        )
        .selectExpr(
            *ID,
            f"{TOTAL} AS vote_count",
            "mean AS mean_score",
            "stddev AS score_stddev",
            "median AS median_score",
            "mode AS mode_score",
            "score AS listed_score",
        )
    )


def top_titles_per_quarter(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top titles by score for each premiere quarter, breaking ties by larger audience.

    Spark applies the rank limit in each task before the shuffle, so skewed quarters stay cheap.
    """
    rank_window = Window.partitionBy("_year", "quarter").orderBy(
        F.desc("score"), F.desc_nulls_last("total"), *ID
    )
    return (
        read_latest_rows_with_id(
            spark, data_dir, TITLES, ["anime_title", "score", "aired_from"]
        )
        .filter("aired_from IS NOT NULL AND score BETWEEN 1 AND 10")
        .join(
            read_latest_rows_with_id(spark, data_dir, STATS, ["total"]),
            list(ID),
            "left",
        )
        .withColumns(
            {"_year": F.year("aired_from"), "quarter": F.quarter("aired_from")}
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {places}")
        .select("_year", "quarter", "place", *ID, "anime_title", "score", "total")
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate title count, audience and drop rate by status and rating, with all subtotals."""
    titles = read_latest_rows_with_id(
        spark, data_dir, TITLES, ["status", "rating", "score"]
    )
    counters = read_latest_rows_with_id(
        spark, data_dir, STATS, ["total", "completed", "dropped"]
    )

    # Spark's cube is empty for empty input; an uncounted all-null row preserves the grand total.
    null_row = create_literal_df(spark, [(None,)], {"anime_id": "bigint"})
    return (
        union_all([titles.join(counters, list(ID)), null_row])
        .cube("status", "rating")
        .agg(
            F.expr(
                "elt(CAST(grouping_id() AS INT) + 1, 'both', 'status', 'rating', 'none') AS by"
            ),
            F.expr("count(anime_id) AS title_count"),
            F.expr("sum(total) AS member_sum"),
            F.expr("sum(completed) AS completed_sum"),
            F.expr("sum(dropped) AS dropped_sum"),
            F.expr("avg(if(score BETWEEN 1 AND 10, score, NULL)) AS mean_score"),
        )
        .filter("title_count > 0 OR by = 'none'")
        .selectExpr(
            "by AS grouped_by",
            "* EXCEPT (by)",
            "try_divide(dropped_sum, member_sum) AS drop_rate",
        )
    )


def premieres_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count premieres per calendar month, with a trailing twelve-month total.

    Titles with a null or out-of-range premiere date are counted under the calendar's sentinel date.
    """
    titles = read_latest_rows_with_id(spark, data_dir, TITLES, ["aired_from"])
    monthly_counts = count_per_month(titles, "aired_from", CATALOGUE.calendar)
    return monthly_counts.withColumnRenamed("row_count", "premiere_count")


def titles_on_air_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles on air, starting and ending on every calendar day.

    A null end date defaults to the extract date if the title is airing, otherwise its start date.
    """
    periods = read_latest_rows_with_id(
        spark, data_dir, TITLES, ["airing", "aired_from", "aired_to"]
    ).withColumn(
        "aired_to",
        F.expr(f"coalesce(aired_to, if(airing, {literal(EXTRACT_DAY)}, aired_from))"),
    )
    daily_counts = count_periods_per_day(
        periods, "aired_from", "aired_to", CATALOGUE.calendar
    )
    return daily_counts.withColumnRenamed("open_count", "on_air_count")


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of score, favorites and the six counters across titles."""
    titles = read_latest_rows_with_id(spark, data_dir, TITLES, ["score", "favorites"])
    measures = titles.join(
        read_latest_rows_with_id(spark, data_dir, STATS, COUNTERS), list(ID)
    )
    pairs = correlations(measures, ["score", "favorites", *COUNTERS])
    return pairs.withColumnRenamed("row_count", "title_count")
