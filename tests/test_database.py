"""Tests for the JDBC sink, using a database embedded in the test process."""

import datetime as dt

import pytest

from tallymart.sinks.database import CONNECTIONS_SETTING, Database, DatabaseSchema
from tests.odd_extracts import EDGE_CASE_STRINGS
from tests.support import create_df, sort_rows, get_physical_plan, rows


@pytest.fixture
def schema(spark):
    return Database.private(spark).namespace("test")


def test_replace_overwrites_table_and_round_trips_values(spark, schema):
    input_rows = [
        (None, None, None, None, None),
        (-(2**63), "", False, dt.date(1, 1, 1), 1e-300),
    ]
    input_rows += [
        (2**40 + n, text, True, dt.date(9999, 12, 31), 0.1)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    schema.replace("t", spark.range(3))
    columns = "id bigint, text string, b boolean, d date, 1 double"
    schema.replace("t", create_df(spark, columns, *input_rows))
    assert rows(schema.read("t")) == sort_rows(input_rows)
    assert schema.table_names() == ["t"]


def test_task_retry_does_not_publish_duplicates(spark, schema, monkeypatch):
    original_insert = DatabaseSchema._insert
    calls = []

    def insert_twice_on_first_call(self, table, df):
        calls.append(table)
        for _ in range(2 if len(calls) == 1 else 1):
            original_insert(self, table, df)

    monkeypatch.setattr(DatabaseSchema, "_insert", insert_twice_on_first_call)
    schema.replace("t", spark.range(3))
    assert rows(schema.read("t")) == [(0,), (1,), (2,)]


def test_rejects_dates_in_gregorian_cutover_gap(spark, schema):
    with pytest.raises(ValueError, match="titles.aired"):
        schema.replace("titles", create_df(spark, "aired date", dt.date(1582, 10, 10)))
    boundary_rows = [(dt.date(1582, 10, 4),), (dt.date(1582, 10, 15),)]
    schema.replace("titles", create_df(spark, "aired date", *boundary_rows))
    assert rows(schema.read("titles")) == boundary_rows


def test_rows_are_materialized_before_jdbc_insert(spark, schema, monkeypatch):
    original_insert = DatabaseSchema._insert
    plans = []

    def capture_plan_and_insert(self, table, df):
        plans.append(get_physical_plan(df))
        original_insert(self, table, df)

    monkeypatch.setattr(DatabaseSchema, "_insert", capture_plan_and_insert)
    schema.replace("t", spark.range(5).join(spark.range(3), "id"))
    assert len(plans) == 1 and "Join" not in plans[0]


def test_partitioned_read_balances_sparse_keys_across_configured_connections(spark):
    session = spark.newSession()
    session.conf.set(CONNECTIONS_SETTING, "3")
    schema = Database.private(session).namespace("test")
    keys_df = session.range(90).selectExpr(
        "if(id = 0, NULL, if(id < 85, id, id << 50)) AS id"
    )
    schema.replace("t", keys_df)
    partition_ids_df = schema.read("t").selectExpr("spark_partition_id() AS task")
    partition_sizes = rows(partition_ids_df.groupBy("task").count())
    assert len(partition_sizes) == 3 and max(size for _, size in partition_sizes) < 40
    assert rows(schema.read("t")) == rows(keys_df)
