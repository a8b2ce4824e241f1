"""Test the operators that track keys and extracts over time against hand-computed results."""

import datetime as dt

from tallymart.operators.calendar import Calendar, count_periods_per_day
from tallymart.operators.timeline import (
    add_daily_changes,
    build_month_end_snapshots,
    build_version_history,
)
from tests.support import create_df, rows

COLUMNS = "id int, day date, n int, value int"


def january_date(day):
    return dt.date(2022, 1, 1) + dt.timedelta(day - 1)


def create_polls_df(spark, *days_and_values):
    """Create poll records for a single key, using argument order as arrival order."""
    indexed_polls = enumerate(days_and_values)
    return create_df(
        spark,
        COLUMNS,
        *[(1, january_date(day), n, value) for n, (day, value) in indexed_polls]
    )


def test_history_orders_late_rows_and_adds_version_for_reverted_value(spark):
    source_df = create_polls_df(spark, (1, None), (2, None), (9, None), (5, 6), (5, 7))
    assert rows(build_version_history(source_df, ["id"], ["value"], "day", "n")) == [
        (1, 1, None, january_date(1), january_date(5)),
        (1, 2, 7, january_date(5), january_date(9)),
        (1, 3, None, january_date(9), None),
    ]


def test_daily_changes_skip_null_measures(spark):
    source_df = create_polls_df(spark, (5, 4), (5, None), (3, None), (1, 10))
    assert rows(add_daily_changes(source_df, ["id"], "value", "day", "n")) == [
        (1, january_date(1), 10, None, None, None),
        (1, january_date(5), 4, january_date(1), -6, -1.5),
    ]


def test_snapshots_forward_fill_months_without_polls(spark):
    source_df = create_polls_df(spark, (-400, 1), (90, 2), (200, 3))
    snapshots_df = build_month_end_snapshots(
        source_df, ["id"], "day", "n", january_date(1), dt.date(2022, 4, 1)
    )
    assert rows(snapshots_df.selectExpr("string(month_end)", "value")) == [
        ("2022-01-31", 1),
        ("2022-02-28", 1),
        ("2022-03-31", 2),
        ("2022-04-30", 2),
    ]


def test_periods_are_counted_per_day_within_calendar_range(spark):
    day_ranges = [(-5, 1), (2, 2), (2, 99), (3, 1), (50, 60)]
    periods_df = create_df(
        spark,
        "a date, b date",
        *[(january_date(start), january_date(end)) for start, end in day_ranges]
    )
    counts_df = count_periods_per_day(
        periods_df, "a", "b", Calendar(january_date(1), january_date(3))
    )
    assert rows(counts_df) == [
        (january_date(1), 1, 0, 1),
        (january_date(2), 2, 2, 1),
        (january_date(3), 1, 0, 0),
    ]
