"""Build the vote histograms and wide mart tables from the typed extracts."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNT_HISTOGRAM,
    COUNT_MART,
    ID,
    PERCENT_HISTOGRAM,
    PERCENT_MART,
    ROW_NO,
    SCORES,
    read_latest_rows,
    read_cleaned_rows,
    read_raw_rows,
    overwrite_and_read_table,
)
from tallymart.operators.pivot import pivot_mean, unpivot_cells
from tallymart.operators.timeline import snapshot_as_of
from tallymart.plans.tables import build_all_tables
from tallymart.sinks.catalog import Catalog


def histogram_counts(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Write one row per title with its latest vote count for each score from 1 to 10."""
    return overwrite_and_read_table(
        _build_table_plan(spark, data_dir, COUNT_HISTOGRAM), COUNT_HISTOGRAM, catalog
    )


def histogram_percent(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Write one row per title with the source percentage for each score from 1 to 10."""
    return overwrite_and_read_table(
        _build_table_plan(spark, data_dir, PERCENT_HISTOGRAM),
        PERCENT_HISTOGRAM,
        catalog,
    )


def mart_counts(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Write the count mart: each title's attributes, list counters and votes per score.

    A title must appear in all three extracts. Each extract is reduced to one row per title before
    the joins, which then reuse that partitioning and need no additional shuffle.
    """
    return overwrite_and_read_table(
        _build_table_plan(spark, data_dir, COUNT_MART), COUNT_MART, catalog
    )


def mart_percent(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Write the percent mart, which has each score's percentage instead of its vote count."""
    return overwrite_and_read_table(
        _build_table_plan(spark, data_dir, PERCENT_MART), PERCENT_MART, catalog
    )


def mart_without_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count mart without deduplication.

    Votes are averaged over all polls, and title rows join many-to-many with their stats rows.
    """
    spec = CATALOGUE.only([COUNT_MART])
    keyless_specs = {
        name: replace(table, key=()) for name, table in spec.clean_tables.items()
    }
    cleaned = {name: read_cleaned_rows(spark, data_dir, name) for name in keyless_specs}
    return build_all_tables(
        replace(spec, tables={**spec.tables, **keyless_specs}), cleaned
    )[COUNT_MART]


def mart_as_of_day(
    spark: SparkSession, data_dir: str, day: dt.date = dt.date(2022, 3, 31)
) -> DataFrame:
    """Build a point-in-time count mart from the rows loaded on or before ``day``."""
    spec = CATALOGUE.only([COUNT_MART])
    snapshots = {
        name: snapshot_as_of(
            read_cleaned_rows(spark, data_dir, name),
            table.key,
            "load_date",
            ROW_NO,
            day,
        )
        for name, table in spec.clean_tables.items()
    }
    return build_all_tables(spec, snapshots)[COUNT_MART]


def pivot_found_labels(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Write mean votes pivoted on every distinct score, and return the table unpivoted."""
    pivoted = pivot_mean(read_raw_rows(spark, data_dir, SCORES), ID, "score", "votes")
    return unpivot_cells(
        overwrite_and_read_table(pivoted, "mean_votes", catalog), ID, "mean_votes"
    )


def _build_table_plan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return a warehouse table as a plan over the typed extracts, without writing it."""
    spec = CATALOGUE.only([table])
    cleaned = {
        name: read_latest_rows(spark, data_dir, name) for name in spec.clean_tables
    }
    return build_all_tables(spec, cleaned)[table]
