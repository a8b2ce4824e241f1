import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.operators.dedup import deduplicate, keep_first, keep_last
from tallymart.operators.pivot import pivot_mean, unpivot_cells
from tests.support import create_df, sort_rows, rows


@pytest.mark.parametrize("payload", ["int", "string"])
@pytest.mark.parametrize(
    ("keep", "positions"), [("last", [2, 3, 5]), ("first", [1, 3, 4]), ("none", [3])]
)
def test_deduplicate_treats_null_keys_as_equal(spark, keep, positions, payload):
    input_rows = [(n, key, n) for n, key in enumerate([1, 1, 2, None, None], start=1)]
    source_df = create_df(spark, f"n bigint, key int, value {payload}", *input_rows)
    deduplicated_rows = rows(deduplicate(source_df, ["key"], "n", keep))
    assert [(n, int(value)) for n, _, value in deduplicated_rows] == [
        (n, n) for n in positions
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    values=st.lists(
        st.tuples(
            st.none() | st.integers(0, 3), st.none() | st.integers(-9, 9), st.booleans()
        ),
        max_size=25,
    ),
    partitions=st.integers(1, 5),
)
def test_keep_last_returns_entire_row_regardless_of_partitioning(
    spark, values, partitions
):
    input_rows = [(n, *row) for n, row in enumerate(values)]
    source_df = create_df(
        spark, "n int, key int, a int, b boolean", *input_rows
    ).repartition(partitions)
    deduplicated_twice_df = keep_last(keep_last(source_df, ["key"], "n"), ["key"], "n")
    assert rows(deduplicated_twice_df) == sort_rows(
        {row[1]: row for row in input_rows}.values()
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_keep_first_returns_entire_row_with_nulls_and_duplicates(spark, partitions):
    source_df = create_df(
        spark,
        "n bigint, key int, votes int, day string",
        *[(2, 1, 7, "later"), (1, 1, None, None), (3, 2, 1, ""), (3, 2, 1, "")],
        *[(5, None, 2, "b"), (4, None, 1, "a")],
        *[(None, 3, 1, "unordered"), (6, 3, 2, "ordered"), (None, 4, 1, "unordered")],
    ).repartition(partitions)
    assert rows(keep_first(source_df.limit(0), ["key"], "n")) == []
    assert rows(keep_first(source_df, ["key"], "n")) == [
        (1, 1, None, None),
        (3, 2, 1, ""),
        (4, None, 1, "a"),
        (6, 3, 2, "ordered"),
        (None, 4, None, None),
    ]


def test_composite_ordering_sorts_nulls_first(spark):
    source_df = create_df(
        spark, "key int, day int, n int", (1, 5, 1), (1, None, 9), (2, None, 3)
    )
    assert rows(keep_last(source_df, ["key"], ["day", "n"])) == [
        (1, 5, 1),
        (2, None, 3),
    ]


def test_keeping_first_or_last_requires_order_column(spark):
    with pytest.raises(ValueError, match="orders the rows"):
        deduplicate(create_df(spark, "key int"), ["key"], None)


@pytest.fixture
def votes(spark):
    return create_df(
        spark,
        "id int, score int, votes double",
        *[(1, 10, 30.0), (1, 10, 35.0), (1, 2, 0.0), (2, 100, 4.0)],
        *[(3, 2, None), (4, None, 1.0), (None, 2, 1.0), (5, 2, float("nan"))],
    )


def test_pivot_averages_values_and_ignores_incomplete_rows(votes):
    pivoted_df = pivot_mean(votes, ["id"], "score", "votes", [2, 3, 10])
    assert pivoted_df.columns == ["id", "2", "3", "10"]
    assert rows(pivoted_df) == [(1, 0.0, None, 32.5), (2, None, None, None)]


def test_pivot_results_are_independent_of_label_count(votes):
    pivoted_df = pivot_mean(votes, ["id"], "score", "votes", range(50)).select(
        "id", "2", "3", "10"
    )
    assert rows(pivoted_df) == rows(
        pivot_mean(votes, ["id"], "score", "votes", [2, 3, 10])
    )


def test_inferred_pivot_labels_are_sorted_numerically(votes):
    unpivoted_df = unpivot_cells(
        pivot_mean(votes, ["id"], "score", "votes"), ["id"], "mean"
    )
    assert rows(unpivoted_df.filter("id = 2").select("label_no", "label", "mean")) == [
        (1, "2", None),
        (2, "10", None),
        (3, "100", 4.0),
    ]


@pytest.mark.parametrize("labels", [32, 33])
def test_numeric_labels_compare_as_strings_for_string_pivot_column(spark, labels):
    input_rows = [(1, "1", 1.0), (1, "01", 5.0), (1, "n/a", 9.0)]
    source_df = create_df(spark, "id int, label string, v double", *input_rows)
    assert rows(
        pivot_mean(source_df, ["id"], "label", "v", range(labels)).select("1")
    ) == [(1.0,)]
