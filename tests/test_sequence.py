"""Test that range-partitioned operators match plain Python loops for any range boundaries."""

import random

import pytest

from tallymart.operators.ranges import IS_SPLIT, MAX_RANGES, RANGE, split_into_ranges
from tallymart.operators.sequence import (
    fill_backward,
    fill_forward,
    number_rows,
    add_running_totals,
)
from tallymart.operators.timeline import join_as_of
from tests.support import create_df, sort_rows, rows

COLUMNS = "n bigint, key string, day int, value int"


@pytest.fixture(scope="module")
def polls():
    """Return skewed rows, about half sharing one key, with a long run of null values."""
    rng = random.Random(3)
    return [
        (
            n * n - 2**40,
            rng.choice(["hot"] * 5 + [None, "", "a", "b", f"rare {n}"]),
            rng.choice([None, 1, 2, 2, 2, 3]),
            None if 60 < n < 220 or rng.random() < 0.5 else n,
        )
        for n in range(300)
    ]


def run_forward_fill(records, grouped):
    last_values, result = {}, []
    for n, key, day, value in records:
        group = key if grouped else None
        last_values[group] = last_values.get(group) if value is None else value
        result.append((n, key, day, last_values[group]))
    return sort_rows(result)


@pytest.mark.parametrize("ranges", [1, 7, 300])
@pytest.mark.parametrize("groups", [[], ["key"]])
def test_backward_fill_crosses_range_boundaries(spark, polls, groups, ranges):
    result_df = fill_backward(
        create_df(spark, COLUMNS, *polls), ["value"], ["n"], groups, ranges
    )
    assert rows(result_df) == run_forward_fill(polls[::-1], groups)


def test_forward_fill_crosses_range_boundaries(spark, polls):
    result_df = fill_forward(
        create_df(spark, COLUMNS, *polls), ["value"], ["n"], ["key"]
    )
    assert rows(result_df) == run_forward_fill(polls, grouped=True)


@pytest.mark.parametrize("ranges", [2, 300])
@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbers_are_consecutive_with_nulls_last(spark, polls, groups, ranges):
    row_numbers, expected = {}, []
    for row in sorted(polls, key=lambda row: (row[2] is None, row[2], row[0])):
        group = row[1] if groups else None
        row_numbers[group] = row_numbers.get(group, 9) + 1
        expected.append((*row, row_numbers[group]))
    source_df = create_df(spark, COLUMNS, *polls).repartition(5)
    assert rows(
        number_rows(source_df, "no", ["day", "n"], groups, 10, ranges)
    ) == sort_rows(expected)


def test_row_numbers_are_exact_when_sort_key_is_more_precise_than_boundaries(spark):
    timestamps_df = spark.range(200).selectExpr(
        "id", "timestamp_micros(id DIV 50) AS part", "timestamp_micros(id * 70) AS at"
    )
    numbered_df = number_rows(timestamps_df, "no", ["at"], ["part"], ranges=16)
    assert rows(numbered_df.select("id", "no")) == [(n, n % 50 + 1) for n in range(200)]


def test_query_can_be_planned_with_max_ranges(spark):
    source_df = spark.range(100_000).selectExpr("id DIV 5 AS key", "id")
    numbered_df = number_rows(source_df, "no", ["id"], ["key"], ranges=MAX_RANGES)
    assert numbered_df.filter("no = id % 5 + 1").count() == 100_000


def test_skewed_key_is_spread_across_ranges_with_bounded_carryover(spark):
    source_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id * id AS n"
    )
    partitioned_df = split_into_ranges(source_df, ["key"], ["n"], ranges=32)
    assert (
        max(row["count"] for row in partitioned_df.groupBy(RANGE).count().collect())
        < 60_000 / 12
    )
    assert (
        partitioned_df.filter(IS_SPLIT).select(RANGE, "key").distinct().count()
        <= 2 * 33
    )


def test_as_of_join_matches_latest_state_at_or_before_event(spark, polls):
    events = [(n, key, day) for n, key, day, _ in polls[::2]]
    states = polls[1::8]

    def find_latest_state(key, day):
        candidates = [
            (state_day, n, value)
            for n, state_key, state_day, value in states
            if None not in (key, day, state_day)
            and state_key == key
            and state_day <= day
        ]
        return max(candidates)[1:] if candidates else (None, None)

    joined_df = join_as_of(
        create_df(spark, "event bigint, key string, day int", *events),
        create_df(spark, COLUMNS, *states),
        ["key"],
        "day",
        "event",
        "n",
    )
    assert rows(joined_df) == sort_rows(
        (*event, *find_latest_state(*event[1:])) for event in events
    )


@pytest.mark.parametrize("ranges", [1, 7])
def test_running_totals_carry_across_ranges_and_skip_nulls(spark, ranges):
    source_df = spark.range(60).selectExpr(
        "id", "id % 2 AS side", "nullif(id % 5, 0) AS value"
    )
    totals_df = add_running_totals(
        source_df, {"total": "value"}, ["id"], ["side"], ranges
    )
    expected = [(n, sum(k % 5 for k in range(n % 2, n + 1, 2))) for n in range(60)]
    assert rows(totals_df.select("id", "total")) == expected
