"""Tests that sketch estimates stay within their documented error bounds of the exact counts."""

import pyarrow.parquet as pq
import pytest

from tallymart.jobs.estimates import (
    approx_common_values,
    approx_distinct_profile,
    approx_histogram_bounds,
)
from tallymart.operators.sketches import find_frequent_values
from tests.support import rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_column(data_dir, table, column):
    """Return a column's total row count and its non-null values."""
    values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[column]
    return len(values), values.drop_null().to_pylist()


def test_finds_value_at_frequency_threshold_in_high_cardinality_column(spark):
    values_df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    [(_, value, estimate)] = rows(find_frequent_values(values_df, ["value"]))
    assert value == -1 and abs(estimate - 10_000) < 2_500
