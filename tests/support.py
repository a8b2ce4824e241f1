"""Helpers for building DataFrames and for comparing and inspecting results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb

from tallymart.functions.quoting import create_literal_df
from tallymart.workspace import get_shared_folder


def create_df(spark, schema, *values):
    """Create a DataFrame from a ``"name type, ..."`` schema and one tuple or scalar per row."""
    types = dict(column.split() for column in schema.split(", "))
    return create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in values], types
    )


def rows(result):
    """Collect a DataFrame's rows as tuples, sorted with nulls last."""
    table = result.toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(tuples):
    """Sort tuples with nulls last, comparing doubles to nine significant digits."""

    def sort_key(value):
        return value is None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return the sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return sort_rows(connection.sql(sql).fetchall())


def assert_same_rows(actual, expected):
    """Assert that two sorted row lists are equal, comparing doubles within a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def list_working_dirs(spark):
    """Return the intermediate table, landing, feed and stream directories in the shared folder."""
    paths = Path(get_shared_folder(spark), "tallymart").glob("*")
    return {
        path
        for path in paths
        if path.name.startswith(("rows", "landing", "feed", "stream"))
    }


def get_physical_plan(result):
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


@contextlib.contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
