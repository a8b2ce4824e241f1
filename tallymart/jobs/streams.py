"""Streaming jobs that update tables incrementally as polled records arrive.

Each job replays a stored extract in several deliveries. Its stream stops after every delivery and
resumes from its checkpoint for the next, as it would when run on a schedule.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNTERS,
    ID,
    NEXT_DELIVERY_SUFFIX,
    PERCENT_MART,
    ROW_NO,
    SCORES,
    STATS,
    TITLES,
    get_warehouse_namespace,
    read_latest_rows_with_id,
    read_raw_rows,
    read_csv_records,
    build_typed_spec,
)
from tallymart.operators.clean import clean
from tallymart.parallel import run_parallel
from tallymart.plans.incremental import IncrementalRefresh
from tallymart.sinks.catalog import Catalog, Namespace
from tallymart.sinks.keyed import KeyedTable
from tallymart.sources.ingest import read_sources
from tallymart.streaming.feed import Feed, replay
from tallymart.streaming.tables import (
    SERIAL_RANGE,
    append_rows,
    append_unseen,
    keep_current,
    keep_reports,
    keep_totals,
)
from tallymart.workspace import materialize

LIVE_NAMESPACE = f"{CATALOGUE.namespace}_live"

# Aggregate function used to merge each metric across batches for the same week and rating.
WEEKLY_TOTALS = {
    "polls": "sum",
    "watching_sum": "sum",
    "watching_count": "sum",
    "max_total": "max",
}


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Append each valid record from incoming vote CSV files to a table exactly once."""
    table = "streamed_scores"
    extract = CATALOGUE.tables[SCORES].source
    namespace = _reset_table(spark, catalog, table)
    feed = Feed.of_records(
        read_csv_records(spark, data_dir, extract), CATALOGUE.sources[extract].columns
    )
    votes = _clean_stream(feed.stream, SCORES)
    replay([feed], partial(append_rows, votes, namespace, table))
    namespace.refresh(table)
    return namespace.read(table)


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Deduplicate and store a feed with redelivered rows, however late the duplicates arrive."""
    table = "received_scores"
    namespace = _reset_table(spark, catalog, table)
    feed = Feed.of_rows(read_raw_rows(spark, data_dir, SCORES, NEXT_DELIVERY_SUFFIX))
    votes = _clean_stream(feed.stream, SCORES)
    replay([feed], partial(append_unseen, votes, namespace, table, ROW_NO))
    return namespace.read(table).drop(SERIAL_RANGE)


def stream_current_stats(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Upsert each title's last delivered counters and its poll count into a keyed table."""
    table = KeyedTable(
        _reset_table(spark, catalog, "current_stats"), "current_stats", ID
    )
    feed = Feed.of_rows(read_raw_rows(spark, data_dir, STATS))
    counters = _clean_stream(feed.stream, STATS).select(
        *ID, *COUNTERS, "load_date", ROW_NO
    )
    replay([feed], partial(keep_current, counters, table, ROW_NO, "poll_count"))
    return table.read()


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Maintain weekly counter aggregates per audience rating; late rows update their own week.

    Each batch is pre-aggregated by title and week before joining to the ratings, so a frequently
    polled title does not skew the join.
    """
    namespace = _reset_table(spark, catalog, "weekly_activity")
    table = KeyedTable(namespace, "weekly_activity", ["week_start", "rating"])
    ratings = materialize(read_latest_rows_with_id(spark, data_dir, TITLES, ["rating"]))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(*ID, F.expr("trunc(load_date, 'week') AS week_start"))
            .agg(
                F.expr("count(1) AS polls"),
                F.expr("sum(CAST(watching AS DOUBLE)) AS watching_sum"),
                F.expr("count(watching) AS watching_count"),
                F.expr("max(total) AS max_total"),
            )
            .join(ratings, list(ID), "left")
            .groupBy(*table.keys)
            .agg(
                *[
                    F.expr(f"{agg_fn}({name}) AS {name}")
                    for name, agg_fn in WEEKLY_TOTALS.items()
                ]
            )
        )

    feed = Feed.of_rows(read_raw_rows(spark, data_dir, STATS))
    dated_stats = _clean_stream(feed.stream, STATS).filter("load_date IS NOT NULL")
    counters = dated_stats.select(*ID, "load_date", "watching", "total")
    replay(
        [feed], partial(keep_totals, counters, table, aggregate_batch, WEEKLY_TOTALS)
    )
    return table.read().selectExpr(
        *table.keys,
        "polls AS poll_count",
        "try_divide(watching_sum, watching_count) AS mean_watching",
        "max_total",
    )


def stream_mart_percent(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Incrementally refresh the percentage report from streams of titles, counters and votes.

    After every batch, the stored report matches a full rebuild from all rows received so far.
    """
    catalog = catalog or Catalog.private(spark)
    spec = replace(build_typed_spec(data_dir), namespace=LIVE_NAMESPACE)
    catalog.namespace(LIVE_NAMESPACE).reset()
    incremental_refresh = IncrementalRefresh(
        catalog, spec, [PERCENT_MART], by_position=True
    )

    extracts = read_sources(spark, spec.sources)
    feeds = run_parallel(spark, lambda name: Feed.of_rows(extracts[name]), extracts)
    streams = {name: feed.stream for name, feed in feeds.items()}
    replay(feeds.values(), partial(keep_reports, streams, incremental_refresh))
    return incremental_refresh.read(PERCENT_MART)


def _reset_table(spark: SparkSession, catalog: Catalog | None, table: str) -> Namespace:
    """Drop ``table``, since a replay starts from the first row, and return its namespace."""
    namespace = get_warehouse_namespace(spark, catalog)
    namespace.drop_table(table)
    return namespace


def _clean_stream(stream: DataFrame, table: str) -> DataFrame:
    return clean(stream, replace(CATALOGUE.tables[table], key=()))
