"""Streaming sinks that write to catalog tables.

Each function starts a query and returns it. By default the query processes all available data and
stops; with a trigger interval in ``every`` (such as ``"1 minute"``) it keeps running. Spark replays
interrupted batches, so every write here is idempotent. No stream has a watermark, because late
rows must not be dropped. A table and its checkpoint must be kept together.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymart.functions.quoting import (
    format_column_list,
    create_literal_df,
    quote,
    quote_identifiers,
)
from tallymart.operators.union import union_all
from tallymart.plans.incremental import IncrementalRefresh
from tallymart.sinks.catalog import Namespace, collect_partition_values
from tallymart.sinks.keyed import KeyedTable, partition_filter_sql

LAST_BATCH = "last_batch"
SERIAL_RANGE = "serial_range"

COMPACTION_INTERVAL = 100

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SETTINGS_LOCK = threading.Lock()


def append_rows(
    stream: DataFrame,
    namespace: Namespace,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append every row exactly once. The file sink's metadata log hides uncommitted files."""
    return _build_stream_writer(stream, checkpoint, every).toTable(
        namespace.qualified(table), "parquet"
    )


def append_unseen(
    stream: DataFrame,
    namespace: Namespace,
    table: str,
    serial: str,
    checkpoint: str,
    span: int = 1 << 28,
    every: str | None = None,
) -> StreamingQuery:
    """Append rows deduplicated on ``serial``, a non-null numeric ID column.

    Duplicates can arrive arbitrarily late, so a state store would have to retain every ID forever.
    The target table already has them, so it is used instead. It is range-partitioned on
    ``SERIAL_RANGE`` with ``span`` IDs per partition, and each batch is anti-joined against only
    the partitions it affects. ``span`` must not change for an existing table.
    """
    ranged_df = stream.withColumn(SERIAL_RANGE, F.expr(f"{quote(serial)} DIV {span}"))
    namespace.create_table(table, dict(ranged_df.dtypes), SERIAL_RANGE)

    def process_batch(batch: DataFrame, _: int) -> None:
        partition_filter = partition_filter_sql(
            SERIAL_RANGE, collect_partition_values(batch, SERIAL_RANGE)
        )
        existing_ids_df = (
            namespace.read(table).filter(partition_filter).selectExpr(quote(serial))
        )
        new_rows_df = batch.dropDuplicates([serial]).join(
            existing_ids_df, serial, "left_anti"
        )
        namespace.append(table, new_rows_df.hint("rebalance", SERIAL_RANGE))
        namespace.refresh(table)

    return (
        _build_stream_writer(ranged_df, checkpoint, every)
        .foreachBatch(process_batch)
        .start()
    )


def keep_current(
    stream: DataFrame,
    table: KeyedTable,
    position: str,
    count: str,
    checkpoint: str,
    state_partitions: int | None = None,
    compact_every: int = COMPACTION_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the latest row per key by ``position``, with the key's row count in ``count``.

    The state store holds one off-heap entry per key and receives partial aggregates, so hot keys
    do not cause skew. Only the keys that a batch changed are written to the table, which is
    compacted every ``compact_every`` batches. ``state_partitions`` defaults to one partition
    per core.
    """
    value_columns = [name for name in stream.columns if name not in table.keys]
    latest_df = (
        stream.groupBy(*quote_identifiers(table.keys))
        .agg(
            F.expr(
                f"max_by(struct({format_column_list(value_columns)}), {quote(position)}) AS _row"
            ),
            F.expr(f"count(1) AS {quote(count)}"),
        )
        .selectExpr(*quote_identifiers(table.keys), "_row.*", quote(count))
    )
    table.create(latest_df)

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df)
        if (batch_id + 1) % compact_every == 0:
            table.compact()

    spark = stream.sparkSession
    with _configure_state_store(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    ):
        return (
            _build_stream_writer(latest_df, checkpoint, every)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


def keep_totals(
    stream: DataFrame,
    table: KeyedTable,
    summarize: Callable[[DataFrame], DataFrame],
    combine: Mapping[str, str],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch's aggregates into running totals, so late rows update existing groups.

    ``summarize`` aggregates a batch to one row per key. As a batch query, it can aggregate before
    joining, which a stream cannot do without state for every intermediate key. ``combine`` maps
    each column to the aggregate function that merges it, such as ``sum`` or ``max``. Each row
    stores the ID of the last batch merged into it, so a replayed batch has no effect.
    """

    def aggregate_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return summarize(batch).withColumn(LAST_BATCH, F.expr(f"{batch_id}L"))

    table.create(
        aggregate_batch(
            create_literal_df(stream.sparkSession, [], dict(stream.dtypes)), 0
        )
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        updates_df = aggregate_batch(batch, batch_id)
        table.merge(
            updates_df,
            lambda existing_df: _merge_aggregates(
                existing_df, updates_df, table.keys, combine, batch_id
            ),
        )

    return (
        _build_stream_writer(stream, checkpoint, every)
        .foreachBatch(process_batch)
        .start()
    )


def keep_reports(
    streams: Mapping[str, DataFrame],
    reports: IncrementalRefresh,
    checkpoint: str,
    compact_every: int = COMPACTION_INTERVAL,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally refresh reports from one stream per source. Rows may arrive out of order.

    The streams run as one query, so that each table has one writer and one checkpoint. The tables
    are compacted every ``compact_every`` batches.
    """
    if not reports.by_position:
        raise ValueError(
            "Streams arrive out of order, so the reports must merge by position"
        )
    reports.create(streams)
    combined_df = union_all(
        stream.selectExpr(f"struct(*) AS {quote(name)}")
        for name, stream in streams.items()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with _persist_batch(batch):
            source_dfs = {
                name: batch.filter(f"{quote(name)} IS NOT NULL") for name in streams
            }
            reports.apply(
                {name: df.select(f"{quote(name)}.*") for name, df in source_dfs.items()}
            )
        if (batch_id + 1) % compact_every == 0:
            reports.compact()

    return (
        _build_stream_writer(combined_df, checkpoint, every)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def _persist_batch(batch: DataFrame) -> Iterator[None]:
    """Persist a batch to executor disk for the duration of the context.

    Filters are not pushed down to a batch's sources, so each query would rescan all of them.
    Disk-only storage leaves memory free for tasks. The cache is populated eagerly, as concurrent
    queries would otherwise each compute it.
    """
    batch.persist(StorageLevel.DISK_ONLY)
    try:
        batch.select().write.save(format="noop", mode="append")
        yield
    finally:
        batch.unpersist()


@contextmanager
def _configure_state_store(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Configure the state store for queries started in the context, which copy the session config.

    Uses RocksDB unless the session already sets a provider. The number of state partitions is
    fixed for the life of a checkpoint, and adaptive query execution cannot coalesce them.
    """
    with _SETTINGS_LOCK:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (_STATE_STORE_SETTING, _SHUFFLE_PARTITIONS_SETTING)
        }
        spark.conf.set(
            _STATE_STORE_SETTING,
            original_conf[_STATE_STORE_SETTING] or _ROCKSDB_PROVIDER,
        )
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _merge_aggregates(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    combine: Mapping[str, str],
    batch_id: int,
) -> DataFrame:
    combined_df = union_all(
        [existing_df.withColumn("_stored", F.lit(True)), updates_df]
    )
    is_replay_sql = f"count_if(_stored AND {LAST_BATCH} >= {batch_id}) > 0"
    agg_funcs = {**combine, LAST_BATCH: "max"}
    return combined_df.groupBy(*quote_identifiers(keys)).agg(
        *[
            F.expr(
                f"if({is_replay_sql}, max(if(_stored, {name}, NULL)), {agg_func}({name})) AS {name}"
            )
            for name, agg_func in zip(quote_identifiers(agg_funcs), agg_funcs.values())
        ]
    )


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
