"""Clean, deduplicate, join, backfill and number the rows of the typed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNTERS,
    EXTRACT_DAY,
    ID,
    ROW_NO,
    SCORES,
    STATS,
    STATUSES,
    TITLES,
    read_latest_rows_with_id,
    read_latest_rows,
    read_cleaned_rows,
    read_raw_rows,
)
from tallymart.operators.clean import CleaningRules, clean
from tallymart.operators.dedup import drop_duplicated_keys, keep_first
from tallymart.operators.joins import join_all
from tallymart.operators.sequence import fill_backward, number_rows
from tallymart.workspace import materialize

TITLE_DIGEST_RULES = CleaningRules(
    rename={
        "id": "anime_id",
        "score": "rating",
        "rating": "audience",
        "episodes": "length",
    },
    recode={
        "airing": CATALOGUE.tables[TITLES].recode["airing"],
        "status": dict(zip(STATUSES, ("finished", "running", "upcoming"))),
    },
    dates=["aired_from"],
    stamp={"load_date": EXTRACT_DAY},
    columns=[
        ROW_NO,
        *ID,
        "status",
        "audience",
        "rating",
        "airing",
        "aired_from",
        "load_date",
    ],
)


def rename_and_recode(
    spark: SparkSession, data_dir: str, rules: CleaningRules = TITLE_DIGEST_RULES
) -> DataFrame:
    """Clean every title snapshot using custom rules instead of the warehouse defaults."""
    return clean(read_raw_rows(spark, data_dir, TITLES), rules, ROW_NO)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by title and score, keeping the first delivered row unchanged."""
    return keep_first(
        read_raw_rows(spark, data_dir, SCORES), CATALOGUE.tables[SCORES].key, ROW_NO
    )


def dedup_drop_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote rows whose (title, score) key occurs exactly once."""
    return drop_duplicated_keys(
        read_raw_rows(spark, data_dir, SCORES), CATALOGUE.tables[SCORES].key
    )


def join_matching_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each title to all of its counter snapshots using null-safe equality on the id.

    Both sources have a load date; the output uses the title's.
    """
    titles = read_latest_rows(spark, data_dir, TITLES, ["anime_title", "load_date"])
    counters = read_cleaned_rows(spark, data_dir, STATS).selectExpr(
        "row_no AS stats_row_no", *ID, "total"
    )
    joined = join_all([titles, counters], ID, match_nulls=True, crowded=[1])
    return joined.select("stats_row_no", *ID, "anime_title", "total", "load_date")


def backfill_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null vote load dates from the next dated row in the extract, regardless of title."""
    votes = read_cleaned_rows(spark, data_dir, SCORES).selectExpr(
        ROW_NO, *ID, "load_date", "load_date IS NULL AS was_filled"
    )
    filled = fill_backward(votes, ["load_date"], [ROW_NO])
    return filled.withColumn(
        "was_filled", F.expr("was_filled AND load_date IS NOT NULL")
    )


def backfill_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each null counter with the next non-null value for the same title.

    Rows with a null id belong to no title and pass through unchanged.
    """
    counters = read_raw_rows(spark, data_dir, STATS).drop("load_date")
    filled = fill_backward(
        counters.filter("anime_id IS NOT NULL"), COUNTERS, [ROW_NO], groups=ID
    )
    return filled.unionByName(counters.filter("anime_id IS NULL"))


def number_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all vote rows from 1 by load date and delivery order, with null dates last."""
    votes = read_cleaned_rows(spark, data_dir, SCORES).select(ROW_NO, *ID, "load_date")
    return number_rows(votes, "sequence_no", ["load_date", ROW_NO])


def number_within_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number titles from 1 within each year and quarter, ordered by premiere date."""
    premieres = (
        read_latest_rows_with_id(spark, data_dir, TITLES, ["aired_from"])
        .filter("aired_from IS NOT NULL")
        .withColumns(
            {"_year": F.year("aired_from"), "quarter": F.quarter("aired_from")}
        )
    )
    return number_rows(
        materialize(premieres),
        "premiere_no",
        ["aired_from", *ID],
        groups=["_year", "quarter"],
    )
