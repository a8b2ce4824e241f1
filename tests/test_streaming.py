"""Test stream recovery from the worst-case failure: a batch written but not yet committed."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallymart.plans.incremental import IncrementalRefresh
from tallymart.plans.spec import parse_spec
from tallymart.sinks.keyed import KeyedTable
from tallymart.sources.positions import POSITION
from tallymart.streaming.feed import INBOX_OPTIONS, Feed
from tallymart.streaming.tables import (
    SERIAL_RANGE,
    append_rows,
    append_unseen,
    keep_current,
    keep_reports,
    keep_totals,
)
from tests.support import create_df, rows

COLUMNS = "id int, n bigint, value int"


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, input_dir, columns=COLUMNS):
        input_dir.mkdir()
        self.spark = spark
        self.folder = str(input_dir)
        self.columns = columns
        self.stream = spark.readStream.schema(columns).parquet(self.folder)

    def receive(self, *records):
        create_df(self.spark, self.columns, *records).coalesce(1).write.parquet(
            self.folder, "append"
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def run_with_a_repeated_batch(inbox, tmp_path):
    """Run a query on two micro-batches, then replay the second by deleting its commit files."""

    def run(start_query, first_batch, second_batch):
        for batch in (first_batch, second_batch):
            inbox.receive(*batch)
            start_query().awaitTermination()
        commit_files = list((tmp_path / "checkpoint" / "commits").glob("*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        restarted_query = start_query()
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0].batchId == 1

    return run


def test_rows_are_appended_exactly_once(
    namespace, inbox, checkpoint, run_with_a_repeated_batch
):
    run_with_a_repeated_batch(
        lambda: append_rows(inbox.stream, namespace, "t", checkpoint),
        [(1, 1, 1)],
        [(1, 1, 1), (2, 2, None)],
    )
    assert rows(namespace.read("t")) == [(1, 1, 1), (1, 1, 1), (2, 2, None)]


def test_resent_rows_are_deduplicated(
    namespace, inbox, checkpoint, run_with_a_repeated_batch
):
    run_with_a_repeated_batch(
        lambda: append_unseen(inbox.stream, namespace, "t", "n", checkpoint),
        [(1, 5, 0), (1, 5, 0), (1, 9, 0)],
        [(1, 5, 0), (1, 2, 0), (None, 7, None)],
    )
    stored_df = namespace.read("t").drop(SERIAL_RANGE)
    assert rows(stored_df) == [(1, 2, 0), (1, 5, 0), (1, 9, 0), (None, 7, None)]


def test_batch_with_late_and_new_rows_prunes_unaffected_partitions(
    namespace, inbox, checkpoint
):
    def ingest(*sequence_numbers):
        inbox.receive(*[(1, number, 0) for number in sequence_numbers])
        append_unseen(
            inbox.stream, namespace, "t", "n", checkpoint, span=10
        ).awaitTermination()

    ingest(*range(55))
    unaffected_files = [
        path for path in namespace.read("t").inputFiles() if re.search("=[1-4]/", path)
    ]
    assert len(unaffected_files) == 4
    for path in unaffected_files:
        Path(urlparse(path).path).write_text(
            "Damaged for the test, so that reading it fails."
        )
    ingest(3, 57)
    affected_df = namespace.read("t").filter(f"{SERIAL_RANGE} IN (0, 5)").select("n")
    assert rows(affected_df) == [(n,) for n in [*range(10), *range(50, 55), 57]]


@pytest.mark.parametrize("compact_every", [2, 100])
def test_late_row_is_counted_but_does_not_overwrite_latest(
    namespace, inbox, checkpoint, run_with_a_repeated_batch, compact_every
):
    table = KeyedTable(namespace, "t", ["id"])
    run_with_a_repeated_batch(
        lambda: keep_current(
            inbox.stream, table, "n", "polls", checkpoint, 2, compact_every
        ),
        [(1, 9, None), (None, 1, 1), (2, 3, 3)],
        [(1, 4, 4), (None, 2, 2)],
    )
    assert rows(table.read()) == [(1, 9, None, 2), (2, 3, 3, 1), (None, 2, 2, 2)]
    assert (namespace.table_names() == ["t"]) == (compact_every == 2)


def test_batch_is_added_to_totals_exactly_once(
    namespace, inbox, checkpoint, run_with_a_repeated_batch
):
    def aggregate_batch(batch_df):
        return batch_df.groupBy("id").agg(
            F.sum("n").alias("total"), F.max("value").alias("peak")
        )

    table = KeyedTable(namespace, "t", ["id"])
    aggregations = {"total": "sum", "peak": "max"}
    run_with_a_repeated_batch(
        lambda: keep_totals(
            inbox.stream, table, aggregate_batch, aggregations, checkpoint
        ),
        [(1, 1, 8), (None, 10, None), (2, 5, 5)],
        [(1, 2, 3), (None, 20, None), (3, 7, 7)],
    )
    totals_df = table.read().select("id", *aggregations)
    assert rows(totals_df) == [(1, 3, 8), (2, 5, 5), (3, 7, 7), (None, 30, None)]


def test_report_includes_key_only_while_present_in_all_joined_tables(
    spark, catalog, tmp_path, checkpoint
):
    tables = {
        "titles": {"source": "titles", "key": "id"},
        "votes": {"source": "votes", "key": ["id", "score"]},
        "wide": {
            "pivot": "votes",
            "key": "id",
            "label": "score",
            "value": "share",
            "labels": [1],
        },
        "report": {"join": ["titles", "wide"], "key": "id"},
    }
    sources = {name: {"path": name} for name in ("titles", "votes")}
    spec = parse_spec({"namespace": "n", "sources": sources, "tables": tables})
    refresh = IncrementalRefresh(catalog, spec, ["report"], by_position=True)
    titles = FileStreamSource(
        spark, tmp_path / "titles", f"{POSITION} bigint, id int, name string"
    )
    votes = FileStreamSource(
        spark, tmp_path / "votes", f"{POSITION} bigint, id int, score int, share double"
    )

    def ingest_and_read_report(source, *records):
        source.receive(*records)
        streams = {"titles": titles.stream, "votes": votes.stream}
        keep_reports(streams, refresh, checkpoint).awaitTermination()
        return rows(refresh.read("report"))

    assert ingest_and_read_report(votes, (5, 1, 1, 40.0), (6, 2, 1, 60.0)) == []
    assert ingest_and_read_report(titles, (1, 1, "a"), (2, 2, "b")) == [
        (1, "a", 40.0),
        (2, "b", 60.0),
    ]
    assert ingest_and_read_report(votes, (7, 1, 1, None), (4, 2, 1, None)) == [
        (2, "b", 60.0)
    ]


def test_reports_read_each_row_once_and_leave_nothing_cached(
    spark, catalog, tmp_path, checkpoint
):
    names = ["left", "right", "silent"]
    tables = {name: {"source": name, "key": "id"} for name in names}
    tables["report"] = {"join": names[:2], "key": "id", "match_nulls": True}
    sources = {name: {"path": name} for name in names}
    spec = parse_spec({"namespace": "n", "sources": sources, "tables": tables})
    refresh = IncrementalRefresh(catalog, spec, by_position=True)
    stream_sources = {
        name: FileStreamSource(
            spark, tmp_path / name, f"{POSITION} bigint, id int, {name}_text string"
        )
        for name in names
    }
    stream_sources["left"].receive(
        (1, 1, "a"), (2, 1, None), (2, 1, None), (3, None, "")
    )
    stream_sources["right"].receive((1, 1, "b"), (2, None, None), (3, 2, "c"))
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_ids_before = set(get_cached_rdds())

    query = keep_reports(
        {name: source.stream for name, source in stream_sources.items()},
        refresh,
        checkpoint,
    )
    query.awaitTermination()
    assert rows(refresh.read("report")) == [(1, None, "b"), (None, "", None)]
    assert set(get_cached_rdds()) <= cached_ids_before
    assert sum(progress.numInputRows for progress in query.recentProgress) == 7


def test_feed_delivers_all_rows_and_splits_duplicates_across_batches(spark):
    feed = Feed.of_rows(spark.range(60, numPartitions=2).selectExpr("id DIV 2 AS n"))
    snapshots = []
    while feed.deliveries_left:
        feed.deliver()
        snapshots.append(
            rows(spark.read.options(**INBOX_OPTIONS).parquet(feed.inbox.path))
        )
    assert [len(snapshot) for snapshot in snapshots] == [20, 40, 60]
    assert len(set(snapshots[0])) == 20 and snapshots[-1] == [
        (n // 2,) for n in range(60)
    ]
