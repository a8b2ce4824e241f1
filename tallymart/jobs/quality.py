"""Data quality checks to run on the extracts before relying on downstream tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import parse_iso_date_prefix
from tallymart.functions.quoting import literal
from tallymart.functions.text import normalize_name
from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNTERS,
    ID,
    LIST_COUNTERS,
    RATINGS,
    ROW_NO,
    SCORES,
    STATS,
    STATUSES,
    TITLES,
    get_warehouse_namespace,
    read_latest_rows_with_id,
    read_cleaned_rows,
    read_raw_rows,
)
from tallymart.operators.checks import (
    BROKEN_RULES,
    arrivals_per_day,
    flag_broken_rules,
    lost_values,
)
from tallymart.operators.clean import rename_columns
from tallymart.operators.joins import join_dimension
from tallymart.operators.keys import find_key_violations
from tallymart.operators.union import union_all, union_labelled
from tallymart.sinks.catalog import Catalog
from tallymart.sinks.publish import publish_together
from tallymart.workspace import materialize

# Maps each rule name to the SQL condition under which a title row violates it.
TITLE_RULES = {
    "missing_id": "id IS NULL",
    "unknown_status": f"status NOT IN ({', '.join(map(literal, STATUSES))})",
    "unknown_rating": f"rating NOT IN ({', '.join(map(literal, RATINGS))})",
    "score_range": "score NOT BETWEEN 1 AND 10",
    "negative_favorites": "favorites < 0",
    "ends_before_start": "finale < premiere",
    "airing_mismatch": "airing IN ('t', 'f') AND (airing = 't') <> (status = 'Currently Airing')",
}


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and null keys of each extract.

    ``version_count`` distinguishes exact duplicates, which have one version, from conflicting rows.
    """
    violations = {
        table.source: find_key_violations(
            rename_columns(read_raw_rows(spark, data_dir, name), table.rename),
            table.key,
            ROW_NO,
        )
        for name, table in CATALOGUE.clean_tables.items()
    }
    return union_labelled(violations, "source_table").selectExpr(
        "source_table",
        *CATALOGUE.tables[SCORES].key,
        "has_null",
        "row_count",
        "version_count",
        "last_position AS last_row_no",
    )


def values_lost_in_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flags and dates that cleaning would turn into null, and where each first occurs."""
    unparseable_by_source = {
        table.source: lost_values(read_raw_rows(spark, data_dir, name), table, ROW_NO)
        for name, table in CATALOGUE.clean_tables.items()
    }
    report = union_labelled(unparseable_by_source, "source_table")
    return report.withColumnRenamed("first_position", "first_row_no")


def validate_titles(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Split the title rows into accepted and quarantine tables, and list each rule violation."""
    namespace = get_warehouse_namespace(spark, catalog)
    date_columns = {
        "premiere": parse_iso_date_prefix("aired_from"),
        "finale": parse_iso_date_prefix("aired_to"),
    }
    titles = read_raw_rows(spark, data_dir, TITLES).withColumns(date_columns)
    flagged = flag_broken_rules(titles, TITLE_RULES).drop(*date_columns)
    output_tables = {
        "titles_accepted": flagged.filter(f"size({BROKEN_RULES}) = 0").drop(
            BROKEN_RULES
        ),
        "titles_quarantine": flagged.filter(f"size({BROKEN_RULES}) > 0"),
    }
    publish_together(output_tables, namespace.replace)
    return namespace.read("titles_quarantine").selectExpr(
        ROW_NO, f"explode({BROKEN_RULES}) AS rule_name", "id AS anime_id"
    )


def stats_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stats rows whose counters are incomplete, negative, or do not sum to the total."""
    problem_sql = f"""
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in COUNTERS)} THEN 'incomplete'
             WHEN least({", ".join(COUNTERS)}) < 0 THEN 'negative'
             WHEN NOT list_sum <=> total THEN 'mismatch' END"""
    return (
        read_raw_rows(spark, data_dir, STATS)
        .withColumn("list_sum", reduce(F.try_add, LIST_COUNTERS))
        .selectExpr(ROW_NO, *ID, "total", "list_sum", f"{problem_sql} AS problem")
        .filter("problem IS NOT NULL")
    )


def recompute_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source percentage alongside one recomputed from the title's latest votes.

    Each window partition has at most ten rows, since the input is deduplicated first.
    """
    return (
        read_latest_rows_with_id(spark, data_dir, SCORES, ["votes", "percentage"])
        .filter("score BETWEEN 1 AND 10 AND votes >= 0")
        .withColumn("title_votes", F.expr("sum(votes) OVER (PARTITION BY anime_id)"))
        .withColumn(
            "implied_percentage", F.expr("try_divide(100D * votes, title_votes)")
        )
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each title id's row count per extract, and whether it appears in each mart."""
    votes = (
        read_raw_rows(spark, data_dir, SCORES)
        .groupBy(*ID, "score")
        .agg(
            F.expr("count(1) AS score_rows"),
            F.expr(
                "score IS NOT NULL AND max_by(votes, row_no) IS NOT NULL AS has_votes"
            ),
            F.expr(
                "score IS NOT NULL AND max_by(percentage, row_no) IS NOT NULL AS has_share"
            ),
        )
    )
    titles = read_raw_rows(spark, data_dir, TITLES).selectExpr(
        "id AS anime_id", "1 AS title_row"
    )
    stats = read_raw_rows(spark, data_dir, STATS).selectExpr(*ID, "1 AS stats_row")
    has_title_and_stats = "count(title_row) > 0 AND count(stats_row) > 0"
    return (
        union_all([titles, stats, votes])
        .filter("anime_id IS NOT NULL")
        .groupBy(*ID)
        .agg(
            F.expr("count(title_row) AS title_rows"),
            F.expr("count(stats_row) AS stats_rows"),
            F.expr("coalesce(sum(score_rows), 0) AS score_rows"),
            F.expr(
                f"{has_title_and_stats} AND count_if(has_votes) > 0 AS in_count_mart"
            ),
            F.expr(
                f"{has_title_and_stats} AND count_if(has_share) > 0 AS in_percent_mart"
            ),
        )
    )


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's rows, titles and late-arriving rows per load date, including empty days."""
    arrivals = {
        table.source: read_cleaned_rows(spark, data_dir, name).selectExpr(
            "row_no AS position", "anime_id AS key", "load_date AS day"
        )
        for name, table in CATALOGUE.clean_tables.items()
    }
    report = arrivals_per_day(union_labelled(arrivals, "source"))
    return rename_columns(
        report,
        {"source": "source_table", "day": "load_date", "key_count": "title_count"},
    )


def same_name_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title names shared by multiple ids, after normalizing case and whitespace.

    Each id is joined to its group's aggregate, which avoids a pairwise self-join.
    """
    titles = materialize(
        read_latest_rows_with_id(spark, data_dir, TITLES, ["anime_title"]).withColumn(
            "name", normalize_name("anime_title")
        )
    ).filter("name IS NOT NULL")
    duplicate_groups = (
        titles.groupBy("name")
        .agg(F.expr("min(anime_id) AS first_id"), F.expr("count(1) AS group_size"))
        .filter("group_size > 1")
    )
    return join_dimension(titles, duplicate_groups, ["name"], "inner").drop("name")
