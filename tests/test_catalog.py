import datetime as dt
import threading

import pytest

from tallymart.operators.keys import KeyViolationError
from tallymart.sinks.catalog import Catalog
from tallymart.sinks.dated import MonthPartitionedTable
from tallymart.sinks.statements import StatementError, run_statements
from tests.support import create_df, get_physical_plan, rows


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises inside a task, after the write has started."""
    return spark.range(4).selectExpr(
        "if(id = 3, raise_error('planned failure'), id) AS id"
    )


def test_replace_discards_previous_data_and_metadata(spark, namespace):
    namespace.replace(
        "t", create_df(spark, "a int, b string", (1, "x")), partition_by="b"
    )
    namespace.describe("t", {None: "old"})
    namespace.replace("t", namespace.read("t").selectExpr("string(a + 1) AS a"))
    assert rows(namespace.read("t")) == [("2",)]
    assert namespace.descriptions("t") == {None: None, "a": None}
    assert namespace.table_names() == ["t"]


def test_failed_replace_preserves_existing_table(spark, namespace, failing):
    namespace.replace("t", spark.range(2))
    with pytest.raises(Exception, match="planned failure"):
        namespace.replace("t", failing)
    assert rows(namespace.read("t")) == [(0,), (1,)]


def test_reset_clears_only_target_namespace(spark, tmp_path):
    (tmp_path / "unrelated.txt").write_text("keep me")
    catalog = Catalog(spark, str(tmp_path), "reset_")
    target = catalog.namespace("mine")
    other = catalog.namespace("other")
    for namespace in (target, other):
        namespace.replace("t", spark.range(1))
    target.reset()
    assert (target.table_names(), other.read("t").count()) == ([], 1)
    assert (tmp_path / "unrelated.txt").exists()


def test_append_resolves_columns_by_name_and_truncate_preserves_schema(
    spark, namespace
):
    namespace.create_table("t", {"a": "bigint", "b": "string", "c": "date"})
    namespace.append_row("t", {"b": "it's", "a": 0})
    namespace.create_table("t", {"other": "int"})
    namespace.append("t", create_df(spark, "c date, a int", (dt.date(2020, 1, 1), 1)))
    assert rows(namespace.read("t")) == [
        (0, "it's", None),
        (1, None, dt.date(2020, 1, 1)),
    ]
    with pytest.raises(ValueError, match="stranger"):
        namespace.append("t", create_df(spark, "stranger int", 1))
    namespace.truncate("t")
    assert (namespace.read("t").columns, namespace.read("t").count()) == (
        ["a", "b", "c"],
        0,
    )


def test_reload_preserves_types_and_comments_and_validates_primary_key(
    spark, namespace
):
    namespace.reload(
        "t", create_df(spark, "id bigint, name string", (1, "a")), key=["id"]
    )
    namespace.describe("t", {None: "Things", "name": "What it is called"})
    namespace.reload("t", create_df(spark, "name string, id int", ("b", 2)), key=["id"])
    with pytest.raises(KeyViolationError):
        namespace.reload("t", create_df(spark, "id int", 3, 3), key=["id"])
    assert rows(namespace.read("t")) == [(2, "b")]
    assert namespace.read("t").dtypes == [("id", "bigint"), ("name", "string")]
    assert namespace.descriptions("t") == {
        None: "Things",
        "id": None,
        "name": "What it is called",
    }


def test_script_stops_at_failed_statement_without_rollback(spark, namespace):
    script = [
        "CREATE TABLE {t} USING parquet AS SELECT * FROM {numbers}",
        "SELECT assert_true(count(*) = 0) FROM {t}",
        "DROP TABLE {t}",
    ]
    with pytest.raises(StatementError) as exc_info:
        run_statements(
            spark, script, {"t": namespace.qualified("t"), "numbers": spark.range(3)}
        )
    assert (exc_info.value.step, namespace.read("t").count()) == (2, 3)


def test_date_range_query_uses_partition_pruning_and_predicate_pushdown(
    spark, namespace
):
    dates_df = spark.range(100).selectExpr(
        "id", "if(id = 0, NULL, date_add(DATE '2021-12-01', int(id))) AS day"
    )
    table = MonthPartitionedTable(namespace, "t", "day")
    for _ in range(2):
        table.store(dates_df, "id")
    result_df = table.between(dt.date(2021, 12, 31), dt.date(2022, 1, 1))
    assert namespace.read("t").count() == 100
    assert rows(result_df) == [(30, dt.date(2021, 12, 31)), (31, dt.date(2022, 1, 1))]
    assert "<= 202201" in get_physical_plan(
        result_df
    ) and "GreaterThanOrEqual(day" in get_physical_plan(result_df)
