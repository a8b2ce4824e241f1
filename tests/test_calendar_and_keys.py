import calendar
import datetime as dt
import math
import re

import pytest

from tallymart.operators.calendar import UNKNOWN_DAY, Calendar
from tallymart.operators.keys import (
    KeyViolationError,
    upsert_dimension,
    find_key_violations,
    validate_primary_key,
    create_dimension,
)
from tests.support import create_df, get_physical_plan, rows, settings


def expected_calendar_row(key, day):
    quarter = (day.month + 2) // 3
    days_in_month = calendar.monthrange(day.year, day.month)[1]
    return (
        *(key, day, day.day, day.month, quarter, day.year),
        *(f"{day:%B}".ljust(9), f"{day:%A}".ljust(9)),
        *(day.timetuple().tm_yday, day.isocalendar().week),
        (day - dt.date(day.year, 3 * quarter - 2, 1)).days + 1,
        *(
            f"{day.replace(day=1):%A}".ljust(9),
            f"{day.replace(day=days_in_month):%A}".ljust(9),
        ),
        *(days_in_month, 365 + calendar.isleap(day.year)),
    )


def test_date_dimension_matches_stdlib(spark):
    expected = [
        expected_calendar_row(n + 2, dt.date(1970, 1, 1) + dt.timedelta(n))
        for n in range(29_221)
    ]
    assert expected[-1][1] == dt.date(2050, 1, 1)
    # Samoa skipped 2011-12-30, so this time zone exposes any intermediate cast to timestamp.
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert rows(Calendar().dimension(spark)) == [
            (1, UNKNOWN_DAY, *[None] * 13),
            *expected,
        ]


def test_calendar_supports_mid_quarter_start_and_unpadded_names(spark):
    day = dt.date(2022, 6, 27)
    dimension_df = Calendar(day, day).dimension(spark, padded=False)
    row = dimension_df.filter("day_key = 2").first()
    assert (row.day_of_quarter, row.month_name, row.day_of_week) == (
        88,
        "June",
        "Monday",
    )
    assert "Exchange" not in get_physical_plan(dimension_df)


def test_calendar_rejects_end_date_before_start_date():
    with pytest.raises(ValueError):
        Calendar(dt.date(2020, 1, 2), dt.date(2020, 1, 1))


@pytest.mark.parametrize("keys", [(1, 2, 2), (1, None)])
def test_rejects_duplicate_or_null_primary_key(spark, keys):
    with pytest.raises(KeyViolationError):
        validate_primary_key(create_df(spark, "key int", *keys), ["key"])


@pytest.mark.parametrize("partitions", ["1", "2", "64"])
def test_version_counts_match_with_and_without_partition_skew(spark, partitions):
    # A single partition never counts as skewed; with 64, every non-empty partition does.
    source_df = create_df(
        spark,
        "n bigint, id int, score int, share double, day string",
        *[
            (1, 1, 1, 0.5, "a"),
            (1, 1, 1, 0.5, "a"),
            (2, 1, 1, 0.5, "a "),
            (3, 1, 2, 0.5, "a"),
        ],
        *[(4, 2, 1, None, None), (5, 2, 1, None, ""), (None, 2, 1, None, None)],
        *[
            (n, 3, 1, share, "a")
            for n, share in enumerate([0.0, -0.0, math.nan, math.nan], 6)
        ],
        *[
            (10, 4, None, 0.5, "a"),
            (None, None, None, None, None),
            (None, None, None, None, None),
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert rows(find_key_violations(source_df.limit(0), ["id", "score"], "n")) == []
        assert rows(find_key_violations(source_df, ["id", "score"], "n")) == [
            (1, 1, False, 3, 2, 2),
            (2, 1, False, 3, 2, 5),
            (3, 1, False, 4, 2, 9),
            (4, None, True, 1, 1, 10),
            (None, None, True, 2, 1, None),
        ]


def test_uniform_keys_are_checked_in_one_shuffle(spark):
    source_df = spark.range(20_000).selectExpr(
        "id AS n", "id DIV 2 AS key", "string(id) AS text"
    )
    assert (
        get_physical_plan(find_key_violations(source_df, ["key"], "n")).count(
            "Exchange"
        )
        == 1
    )


def test_hot_key_is_preaggregated_and_partitioned_by_row_values(spark):
    source_df = spark.range(20_000).selectExpr(
        "id AS n", "if(id % 5 = 0, NULL, id) AS key", "string(id % 100) AS text"
    )
    violations_df = find_key_violations(source_df, ["key"], "n")
    assert re.search(
        r"hashpartitioning\(key#\w+, text#.*\n.*partial_count",
        get_physical_plan(violations_df),
    )
    assert rows(violations_df) == [(None, True, 4000, 20, 19_995)]


def test_upsert_dimension_preserves_surrogate_keys_and_is_idempotent(spark):
    existing_df = create_df(spark, "id int, name string", (30, "c"), (10, "a"))
    updates_df = create_df(
        spark, "id int, name string", (20, "b"), (10, None), (5, "z")
    )
    upserted_df = upsert_dimension(
        create_dimension(existing_df, "id", "key"), updates_df, "id", "key"
    )
    expected = [(1, None, None), (2, 10, None), (3, 30, "c"), (4, 5, "z"), (5, 20, "b")]
    assert rows(upserted_df) == expected
    assert rows(upsert_dimension(upserted_df, updates_df, "id", "key")) == expected
