"""Temporal operators: version history, changes, snapshots and as-of joins.

Windows run only after deduplicating to one row per key and day (or month). Each window partition is
therefore bounded by the date range, no matter how often the key appears in the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import (
    format_column_list,
    literal,
    quote,
    quote_identifiers,
)
from tallymart.operators.dedup import keep_last
from tallymart.operators.sequence import fill_forward
from tallymart.operators.union import union_all


def last_per_day(
    df: DataFrame, keys: Sequence[str], date_col: str, position_col: str
) -> DataFrame:
    """Keep the last row per key and day. Rows with a null key or date are dropped."""
    return keep_last(
        _drop_null_keys_and_dates(df, keys, date_col), [*keys, date_col], position_col
    ).drop(position_col)


def snapshot_as_of(
    df: DataFrame, keys: Sequence[str], date_col: str, position_col: str, as_of: dt.date
) -> DataFrame:
    """Return the latest row per key on or before ``as_of``. Ties resolve to the later position."""
    filtered_df = df.filter(f"{quote(date_col)} <= {literal(as_of)}")
    return keep_last(filtered_df, keys, [date_col, position_col]).drop(position_col)


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    date_col: str,
    position_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and consecutive run of equal ``tracked_cols``.

    Each version has a ``version_no`` starting at 1, its start date as ``valid_from``, and the next
    version's start date as ``valid_to``.
    """
    observations_df = df.selectExpr(
        *quote_identifiers([*keys, *tracked_cols, date_col, position_col])
    )
    state_sql = f"struct({format_column_list(tracked_cols)})"
    date_window = _window_sql(keys, date_col)
    return (
        last_per_day(observations_df, keys, date_col, position_col)
        .withColumn(
            "_unchanged", F.expr(f"{state_sql} <=> lag({state_sql}) {date_window}")
        )
        .filter("NOT _unchanged")
        .selectExpr(
            *quote_identifiers(keys),
            f"row_number() {date_window} AS version_no",
            *quote_identifiers(tracked_cols),
            f"{quote(date_col)} AS valid_from",
            f"lead({quote(date_col)}) {date_window} AS valid_to",
        )
    )


def add_daily_changes(
    df: DataFrame,
    keys: Sequence[str],
    measure_col: str,
    date_col: str,
    position_col: str,
) -> DataFrame:
    """Add ``previous_date``, ``change`` and ``change_per_day`` per key and day, skipping nulls."""
    value_sql = quote(measure_col)
    date_window = _window_sql(keys, date_col)
    measurements_df = df.filter(f"{value_sql} IS NOT NULL").selectExpr(
        *quote_identifiers([*keys, date_col, measure_col, position_col])
    )
    return (
        last_per_day(measurements_df, keys, date_col, position_col)
        .selectExpr(
            "*",
            f"lag({quote(date_col)}) {date_window} AS previous_date",
            f"{value_sql} - lag({value_sql}) {date_window} AS change",
        )
        .withColumn(
            "change_per_day",
            F.expr(f"change / datediff({quote(date_col)}, previous_date)"),
        )
    )


def build_month_end_snapshots(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    position_col: str,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Return each key's latest row, if any, as of every ``month_end`` in the inclusive range."""
    first_month_sql = f"trunc({literal(first_month)}, 'month')"
    last_month_sql = f"trunc({literal(last_month)}, 'month')"
    observations_df = (
        _drop_null_keys_and_dates(df, keys, date_col)
        .withColumn(
            "_month",
            F.expr(f"greatest(trunc({quote(date_col)}, 'month'), {first_month_sql})"),
        )
        .filter(f"_month <= {last_month_sql}")
    )
    valid_to_sql = f"coalesce(lead(_month) {_window_sql(keys, '_month')}, add_months({last_month_sql}, 1))"
    return (
        keep_last(observations_df, [*keys, "_month"], [date_col, position_col])
        .withColumn(
            "_months_valid",
            F.expr(f"CAST(months_between({valid_to_sql}, _month) AS INT)"),
        )
        .withColumn("_age", F.expr("explode(sequence(0, _months_valid - 1))"))
        .withColumn("month_end", F.expr("last_day(add_months(_month, _age))"))
        .drop(position_col, "_month", "_months_valid", "_age")
    )


def join_as_of(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_position_col: str,
    state_position_col: str,
) -> DataFrame:
    """Enrich each event with the columns of its key's latest state at or before the event time.

    Ties resolve to the later ``state_position_col``; null keys and times never match. Instead of a
    join, both sides are unioned and the states are forward-filled. The cost per key is therefore
    the sum of its event and state counts rather than their product. ``event_position_col`` allows
    even events with the same key and time to be distributed across tasks.
    """
    state_cols = [name for name in states_df.columns if name not in (*keys, time_col)]
    state_changes_df = _drop_null_keys_and_dates(states_df, keys, time_col).selectExpr(
        *quote_identifiers([*keys, time_col]),
        "false AS _is_event",
        f"{quote(state_position_col)} AS _turn",
        f"struct({format_column_list(state_cols)}) AS _state",
    )
    timeline_df = union_all(
        [
            events_df.selectExpr(
                "*", "true AS _is_event", f"{quote(event_position_col)} AS _turn"
            ),
            state_changes_df,
        ]
    )
    filled_df = fill_forward(
        timeline_df, ["_state"], [time_col, "_is_event", "_turn"], keys
    )
    return filled_df.filter("_is_event").selectExpr(
        *quote_identifiers(events_df.columns), "_state.*"
    )


def _drop_null_keys_and_dates(
    df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    return df.filter(
        " AND ".join(
            f"{name} IS NOT NULL" for name in quote_identifiers([*keys, date_col])
        )
    )


def _window_sql(keys: Sequence[str], date_col: str) -> str:
    return f"OVER (PARTITION BY {format_column_list(keys)} ORDER BY {quote(date_col)})"
