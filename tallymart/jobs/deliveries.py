"""Incrementally merge the next delivery into existing tables instead of reloading the history.

If the target table does not exist, the job first initializes it from the history. Merges are
idempotent, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNT_MART,
    ID,
    NEXT_DELIVERY_SUFFIX,
    ROW_NO,
    STATS,
    TITLES,
    get_warehouse_namespace,
    read_latest_rows_with_id,
    read_latest_rows,
    read_cleaned_rows,
    build_typed_spec,
)
from tallymart.operators.clean import stamp
from tallymart.operators.dedup import keep_last
from tallymart.operators.joins import join
from tallymart.operators.merge import detect_changes
from tallymart.operators.timeline import last_per_day
from tallymart.plans.incremental import IncrementalRefresh
from tallymart.sinks.catalog import Catalog
from tallymart.sinks.keyed import KeyedTable
from tallymart.sources.ingest import read_sources
from tallymart.workspace import materialized


def upsert_titles(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Upsert the next delivery into the titles table, fully replacing matched rows.

    ``outcome`` is each title's status relative to the history: kept, replaced or inserted.
    """
    table = KeyedTable(get_warehouse_namespace(spark, catalog), "merged_titles", ID)
    if not table.exists():
        table.store(
            stamp(read_latest_rows(spark, data_dir, TITLES), {"outcome": "kept"})
        )
    history_keys_df = stamp(
        table.read().filter("outcome <> 'inserted'").select(*ID),
        {"outcome": "replaced"},
    )
    delivery_df = read_latest_rows(
        spark, data_dir, TITLES, delivery=NEXT_DELIVERY_SUFFIX
    )
    updates_df = join(
        delivery_df, history_keys_df, ID, "left", match_nulls=True
    ).fillna({"outcome": "inserted"})
    with materialized(updates_df) as staged_df:
        table.upsert(staged_df)
    return table.read()


def upsert_newest_stats(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Upsert each title's latest counters from the next delivery, ignoring stale snapshots.

    ``origin`` indicates whether a row came from the history (``base``) or the delivery (``next``).
    """

    def read_latest_stats(origin: str, delivery: str) -> DataFrame:
        stats_df = read_cleaned_rows(spark, data_dir, STATS, delivery).filter(
            "anime_id IS NOT NULL"
        )
        return stamp(
            keep_last(stats_df, ID, ["load_date", ROW_NO]).drop(ROW_NO),
            {"origin": origin},
        )

    table = KeyedTable(
        get_warehouse_namespace(spark, catalog),
        "newest_stats",
        ID,
        newest_by=["load_date"],
    )
    if not table.exists():
        table.store(read_latest_stats("base", ""))
    table.upsert(read_latest_stats("next", NEXT_DELIVERY_SUFFIX))
    return table.read()


def merge_daily_stats(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Upsert the next delivery's counters by title and date, rewriting only affected partitions."""

    def read_daily_stats(delivery: str) -> DataFrame:
        return last_per_day(
            read_cleaned_rows(spark, data_dir, STATS, delivery), ID, "load_date", ROW_NO
        )

    table = KeyedTable(
        get_warehouse_namespace(spark, catalog),
        "daily_stats",
        [*ID, "load_date"],
        "load_date",
    )
    if not table.exists():
        table.store(read_daily_stats(""))
    with materialized(read_daily_stats(NEXT_DELIVERY_SUFFIX)) as delivery_df:
        table.upsert(delivery_df)
    return table.read()


def incremental_mart_refresh(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Incrementally refresh the main mart, recomputing only the titles in the delivery."""
    catalog = catalog or Catalog.private(spark)

    # Also refresh existing reports that share the cleaned tables, or they would go stale.
    existing_tables = set(
        get_warehouse_namespace(spark, catalog).table_names()
    ).difference(CATALOGUE.clean_tables)
    reports = [
        name
        for name in CATALOGUE.tables
        if name == COUNT_MART or name in existing_tables
    ]
    warehouse = IncrementalRefresh(catalog, CATALOGUE, reports)
    if warehouse.missing_tables():
        warehouse.store(read_sources(spark, build_typed_spec(data_dir).sources))
    warehouse.apply(
        read_sources(
            spark, build_typed_spec(data_dir, delivery=NEXT_DELIVERY_SUFFIX).sources
        )
    )
    return warehouse.read(COUNT_MART)


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a delivery, reporting whether each title is new and which columns changed.

    Values are compared after cleaning, using the source column names. Load dates are ignored.
    """

    def read_titles(delivery: str) -> DataFrame:
        cleaned_df = read_latest_rows_with_id(
            spark, data_dir, TITLES, delivery=delivery
        )
        return cleaned_df.drop("load_date").withColumnRenamed("anime_title", "title")

    return detect_changes(read_titles(""), read_titles(NEXT_DELIVERY_SUFFIX), ID)
