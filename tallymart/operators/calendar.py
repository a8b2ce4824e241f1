"""The date dimension, with monthly row counts and daily period counts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import calendar_fields
from tallymart.functions.quoting import literal, create_literal_df, quote

# The unknown member, referenced by facts whose date is null or outside the calendar.
UNKNOWN_KEY = 1
UNKNOWN_DAY = dt.date(1000, 12, 31)

DAY_KEY = "day_key"
DAY = "_date"


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first_day: dt.date = dt.date(1970, 1, 1)
    last_day: dt.date = dt.date(2050, 1, 1)

    def __post_init__(self) -> None:
        if not UNKNOWN_DAY < self.first_day <= self.last_day:
            raise ValueError(
                f"A calendar must run forward from a day after {UNKNOWN_DAY}"
            )

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, in the column ``_date``."""
        num_days = (self.last_day - self.first_day).days + 1
        return spark.range(0, num_days, numPartitions=1).selectExpr(
            f"date_add({literal(self.first_day)}, CAST(id AS INT)) AS {DAY}"
        )

    def dimension(self, spark: SparkSession, padded: bool = True) -> DataFrame:
        """Return the unknown member, then every date in order with its surrogate key and attributes."""
        unknown_df = create_literal_df(
            spark, [(UNKNOWN_KEY, UNKNOWN_DAY)], {DAY_KEY: "int", DAY: "date"}
        )
        days_df = self.days(spark).withColumns(
            {DAY_KEY: self.key_of(DAY), **calendar_fields(DAY, padded)}
        )
        return unknown_df.unionByName(days_df, allowMissingColumns=True)

    def key_of(self, column: str) -> Column:
        """Compute the surrogate key for a date column. Keys are consecutive, so no join is needed."""
        offset = f"datediff({quote(column)}, {literal(self.first_day)})"
        return F.expr(
            f"if({self.covers(column)}, {offset} + {UNKNOWN_KEY + 1}, {UNKNOWN_KEY})"
        )

    def covers(self, column: str) -> str:
        """Return a SQL predicate that checks whether a date column is within the calendar."""
        return f"{quote(column)} BETWEEN {literal(self.first_day)} AND {literal(self.last_day)}"


def count_per_month(
    df: DataFrame, date_col: str, calendar: Calendar, trailing_months: int = 12
) -> DataFrame:
    """Return ``month_start``, ``row_count`` and ``trailing_count`` for every calendar month.

    Rows outside the calendar are counted under ``UNKNOWN_DAY``, whose trailing count is null.
    """
    unknown = literal(UNKNOWN_DAY)
    dated_df = df.selectExpr(
        f"if({calendar.covers(date_col)}, trunc({quote(date_col)}, 'month'), {unknown}) AS month",
        "1 AS rows",
    )
    months_df = calendar.dimension(df.sparkSession).selectExpr(
        f"if({DAY} = {unknown}, {DAY}, trunc({DAY}, 'month'))", "0"
    )
    counts_df = (
        dated_df.union(months_df).groupBy("month").agg(F.expr("sum(rows) AS rows"))
    )

    # Explode each month's count into every trailing window that includes it, starting with its own.
    return (
        counts_df.selectExpr(
            "*",
            f"explode(sequence(0, if(month = {unknown}, 0, {trailing_months - 1}))) AS age",
        )
        .withColumn("month_start", F.add_months("month", "age"))
        .filter(f"month_start <= {literal(calendar.last_day)}")
        .groupBy("month_start")
        .agg(
            F.expr("sum(if(age = 0, rows, 0)) AS row_count"),
            F.expr(f"sum(if(month = {unknown}, NULL, rows)) AS trailing_count"),
        )
    )


def count_periods_per_day(
    df: DataFrame, start_col: str, end_col: str, calendar: Calendar
) -> DataFrame:
    """Return ``_date``, ``open_count``, ``start_count`` and ``end_count`` for every calendar day.

    Periods are inclusive and are never exploded into days: each contributes +1 on its start date
    and -1 after its end date. The running sum over those deltas processes one row per calendar day,
    regardless of input size.
    """
    first_day = literal(calendar.first_day)
    last_day = literal(calendar.last_day)
    start, end = quote(start_col), quote(end_col)
    periods_df = df.filter(
        f"{start} <= {end} AND {start} <= {last_day} AND {end} >= {first_day}"
    )
    events_df = periods_df.selectExpr(f"""
        stack(2, greatest({start}, {first_day}), 1, CAST({start} >= {first_day} AS INT), 0,
                 least({end}, {last_day}), 0, 0, CAST({end} <= {last_day} AS INT))
        AS ({DAY}, opened, started, ended)""")
    days_df = calendar.days(df.sparkSession).selectExpr(DAY, "0", "0", "0")
    totals_df = (
        events_df.union(days_df)
        .groupBy(DAY)
        .agg(
            F.expr("sum(opened) AS opened"),
            F.expr("sum(started) AS start_count"),
            F.expr("sum(ended) AS end_count"),
        )
    )
    return totals_df.selectExpr(
        DAY,
        f"sum(opened - end_count) OVER (ORDER BY {DAY}) + end_count AS open_count",
        "start_count",
        "end_count",
    )
