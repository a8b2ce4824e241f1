import datetime as dt
import re

import pytest
from pyspark.sql import SparkSession
from tallymart.jobs.deliveries import (
    merge_daily_stats,
    upsert_newest_stats,
    upsert_titles,
)
from tallymart.jobs.dimensions import title_dimension
from tallymart.plans.incremental import IncrementalRefresh
from tallymart.plans.spec import SpecError, parse_spec
from tallymart.sinks.catalog import Namespace
from tallymart.sinks.keyed import KeyedTable
from tests.support import create_df, get_physical_plan, rows

COLUMNS = "id int, day int, value string"
MONDAY = dt.date(2022, 1, 3)
TUESDAY = dt.date(2022, 1, 4)


def get_data_files(table):
    return set(table.namespace.read(table.name).inputFiles())


def get_data_file_names(table):
    return {path.rpartition("/")[2] for path in get_data_files(table)}


def test_upsert_replaces_matching_rows_and_is_idempotent(spark, namespace):
    table = KeyedTable(namespace, "t", ["id"])
    table.store(
        create_df(spark, COLUMNS, (1, 5, "kept"), (2, 5, "old"), (None, 5, "old"))
    )
    updates = [
        (2, 1, None),
        (3, 1, "new"),
        (4, 1, "new"),
        (5, 1, "new"),
        (None, 1, "new"),
    ]
    for _ in range(2):
        table.upsert(create_df(spark, COLUMNS, *updates))
        assert rows(table.read()) == [(1, 5, "kept"), *updates]
    table.compact()
    assert rows(table.read()) == [
        (1, 5, "kept"),
        *updates,
    ] and namespace.table_names() == ["t"]


def test_upsert_across_key_range_does_not_rewrite_existing_files(spark, namespace):
    table = KeyedTable(namespace, "t", ["id"])
    table.store(spark.range(10_000, numPartitions=4).selectExpr("id", "0 AS version"))
    for version in (1, 2):
        files_before = get_data_file_names(table)
        table.upsert(
            spark.range(0, 10_000, 50 * version).selectExpr(
                "id", f"{version} AS version"
            )
        )
        assert files_before < get_data_file_names(table)
    assert rows(table.read().groupBy("version").count()) == [
        (0, 9800),
        (1, 100),
        (2, 100),
    ]


def test_replacing_table_discards_previous_upserts(spark, namespace):
    table = KeyedTable(namespace, "t", ["id"])
    table.store(spark.range(2))
    table.upsert(spark.range(5))
    namespace.replace("t", spark.range(1))
    assert rows(table.read()) == [(0,)] and namespace.table_names() == ["t"]


def test_older_row_does_not_overwrite_newer_row(spark, namespace):
    table = KeyedTable(namespace, "t", ["id"], newest_by=["day"])
    table.store(
        create_df(spark, COLUMNS, (1, 5, "stored"), (2, 5, "stored"), (3, 5, "stored"))
    )
    updates_df = create_df(
        spark, COLUMNS, (1, 4, "late"), (2, 5, "tie"), (3, None, "undated")
    )
    table.upsert(updates_df)
    assert rows(table.read()) == [(1, 5, "stored"), (2, 5, "tie"), (3, 5, "stored")]


@pytest.mark.parametrize(
    ("newest_by", "winners"),
    [
        ((), [(1, 4, "late"), (2, 5, None), (3, None, "undated"), (None, 6, "newer")]),
        (["day"], [(1, 5, "first"), (2, 5, None), (3, 5, "first"), (None, 6, "newer")]),
    ],
)
def test_initially_empty_table_reads_upserts_in_single_scan(
    spark, namespace, newest_by, winners
):
    table = KeyedTable(namespace, "t", ["id"], newest_by=newest_by)
    table.create(create_df(spark, COLUMNS))
    first_batch = [(key, 5, "first") for key in (1, 2, 3, None)]
    second_batch = [
        (1, 4, "late"),
        (2, 5, None),
        (3, None, "undated"),
        (None, 6, "newer"),
    ]
    for batch in (first_batch, [], second_batch, second_batch):
        table.upsert(create_df(spark, COLUMNS, *batch))
    assert rows(table.read()) == winners
    assert get_physical_plan(table.read()).count("FileScan") == 1

    table.compact()
    table.upsert(create_df(spark, COLUMNS, (0, 1, "new")))
    assert rows(table.read()) == [(0, 1, "new"), *winners]


def test_upsert_rewrites_only_affected_partitions(spark, namespace):
    schema = "id int, value string, day date"
    table = KeyedTable(namespace, "t", ["id", "day"], divided_by="day")
    table.store(
        create_df(spark, schema, (1, "a", MONDAY), (1, "a", TUESDAY), (2, "a", TUESDAY))
    )
    files_before = get_data_files(table)
    table.upsert(create_df(spark, schema, (1, "b", TUESDAY), (3, "b", None)))
    assert rows(table.read()) == [
        (1, "a", MONDAY),
        (1, "b", TUESDAY),
        (2, "a", TUESDAY),
        (3, "b", None),
    ]
    assert (
        files_before & get_data_files(table)
        == {path for path in files_before if str(MONDAY) in path}
        != set()
    )


def test_restate_deletes_keys_until_upserted_again(spark, namespace):
    table = KeyedTable(namespace, "t", ["id"])
    table.store(create_df(spark, COLUMNS, (1, 1, "a"), (2, 1, "a"), (3, 1, "a")))
    table.restate(
        create_df(spark, "id bigint", 1, 2), create_df(spark, COLUMNS, (2, 2, "b"))
    )
    assert rows(table.read()) == [(2, 2, "b"), (3, 1, "a")]
    table.upsert(create_df(spark, COLUMNS, (1, 3, "c")))
    assert rows(table.read()) == [(1, 3, "c"), (2, 2, "b"), (3, 1, "a")]


@pytest.mark.parametrize(
    "statement",
    [
        "RENAME",
        "CREATE VIEW",
        "INSERT",
        "DROP TABLE.*base",
        "DROP VIEW",
        "staged.*RENAME",
    ],
)
def test_interrupted_merge_loses_no_rows(spark, namespace, monkeypatch, statement):
    table = KeyedTable(namespace, "t", ["id"])
    table.store(create_df(spark, COLUMNS, (1, 1, "kept"), (2, 1, "old")))
    updates_df = create_df(spark, COLUMNS, (2, 2, "new"))
    original_sql = SparkSession.sql

    def fail_before_statement(session, query):
        if re.search(statement, query):
            raise InterruptedError
        return original_sql(session, query)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SparkSession, "sql", fail_before_statement)
        table.upsert(updates_df)
        table.compact()
    table.upsert(updates_df)
    table.compact()
    assert rows(table.read()) == [(1, 1, "kept"), (2, 2, "new")]
    assert namespace.table_names() == ["t"]


def test_orphan_files_from_failed_initial_write_do_not_block_retry(
    spark, namespace, monkeypatch
):
    database_uri = spark.catalog.getDatabase(namespace.name).locationUri

    def fail_before_registering(_, name, df, partition_by):
        df.write.parquet(f"{database_uri}/{name}")
        raise InterruptedError

    table = KeyedTable(namespace, "t", ["id"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Namespace, "_write", fail_before_registering)
        table.store(create_df(spark, COLUMNS, (1, 1, "partial")))
    assert not table.exists()
    table.store(create_df(spark, COLUMNS, (2, 2, "whole")))
    assert rows(table.read()) == [(2, 2, "whole")]


def test_partition_lost_during_overwrite_is_restored(spark, namespace, monkeypatch):
    schema = "id int, day int"
    table = KeyedTable(namespace, "t", ["id", "day"], divided_by="day")
    table.store(create_df(spark, schema, (1, 1), (1, 2)))

    def drop_partition_and_fail(*_):
        spark.sql(f"ALTER TABLE {namespace.qualified('t')} DROP PARTITION (day = 2)")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Namespace, "_copy_partitions", drop_partition_and_fail)
        table.upsert(create_df(spark, schema, (2, 2)))
    table.upsert(create_df(spark, schema, (2, 2)))
    assert rows(table.read()) == [(1, 1), (1, 2), (2, 2)]


def test_partitioned_table_recovers_from_interrupted_swap(
    spark, namespace, monkeypatch
):
    table = KeyedTable(namespace, "t", ["id", "day"], divided_by="day")
    original_sql = SparkSession.sql

    def fail_before_repair(session, query):
        if "REPAIR" in query:
            raise InterruptedError
        return original_sql(session, query)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SparkSession, "sql", fail_before_repair)
        table.store(create_df(spark, "id int, day int", (1, 1)))
    table.upsert(create_df(spark, "id int, day int", (2, 1)))
    assert rows(table.read()) == [(1, 1), (2, 1)] and namespace.table_names() == ["t"]


@pytest.mark.parametrize(
    ("cleaning", "report", "complaint"),
    [
        ({"key": "other"}, {"join": ["rows"]}, "must be keyed by"),
        ({"key": "id", "keep": "first"}, {"join": ["rows"]}, "must keep the last row"),
        (
            {"key": "id"},
            {"pivot": "rows", "label": "a", "value": "b"},
            "must list its labels",
        ),
    ],
)
def test_incremental_refresh_rejects_tables_requiring_full_history(
    catalog, cleaning, report, complaint
):
    tables = {"rows": {"source": "s", **cleaning}, "report": {"key": "id", **report}}
    spec = parse_spec(
        {"namespace": "n", "sources": {"s": {"path": "s"}}, "tables": tables}
    )
    with pytest.raises(SpecError, match=complaint):
        IncrementalRefresh(catalog, spec)
