"""Row numbering, running totals and forward/backward fill for groups of any size.

A plain window sends each group to a single task. Here the sort order is split into ranges, the
window runs within each range, and the result is combined with carry-over values from the preceding
ranges. The carry-over table has at most two rows per range regardless of input size, so it is
broadcast. The input rows are shuffled once.

The input is scanned several times, mostly for the ordering columns only. Materialize it first if it
is expensive to compute. ``order`` should be unique within a group. When filling with a single
ordering column, that column must be non-null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import format_column_list, quote, quote_identifiers
from tallymart.operators.joins import join
from tallymart.operators.ranges import IS_SPLIT, RANGE, sort_key_sql, split_into_ranges
from tallymart.parallel import get_parallelism


class _RunningAggregate(NamedTuple):
    """The SQL expressions that define a running aggregate.

    Attributes:
        inside_range: A window aggregate within a range, up to the current row.
        range_total: An aggregate over all rows of a range.
        over_totals: A window aggregate of ``{total}`` over the preceding ranges.
        combined: The final expression, combining ``{inside}`` and ``{carried}``.
    """

    name: str
    inside_range: str
    range_total: str
    over_totals: str
    combined: str


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    groups: Sequence[str] = (),
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Number each group's rows consecutively from ``start``, in ascending order with nulls last."""
    null_flags = {f"_null_{i}": column for i, column in enumerate(order)}
    flagged_df = df.withColumns(
        {
            flag: F.expr(f"{quote(column)} IS NULL")
            for flag, column in null_flags.items()
        }
    )
    nulls_last_order = [column for pair in null_flags.items() for column in pair]
    ranged_df = split_into_ranges(flagged_df, groups, nulls_last_order, ranges)
    return _apply_running_aggregates(
        ranged_df, [_count(output_col, start)], groups, nulls_last_order
    ).drop(*null_flags)


def number_rows_across_parts(
    df: DataFrame, output_col: str, partition_col: str, order: Sequence[str]
) -> DataFrame:
    """Number rows consecutively from 1 across existing partitions, such as the files of an export.

    ``partition_col`` must be non-null and have bounded cardinality.
    """
    ranged_df = df.withColumns(
        {RANGE: F.expr(quote(partition_col)), IS_SPLIT: F.lit(True)}
    )
    return _apply_running_aggregates(ranged_df, [_count(output_col, 1)], (), order)


def add_running_totals(
    df: DataFrame,
    totals: Mapping[str, str],
    order: Sequence[str],
    groups: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add running totals that include the current row. ``totals`` maps output to input columns."""
    aggregates = []
    for output_col, input_col in totals.items():
        sum_sql = f"sum(coalesce({quote(input_col)}, 0))"
        combined_sql = "{inside} + coalesce({carried}, 0)"
        aggregates.append(
            _RunningAggregate(
                output_col, sum_sql, sum_sql, "sum({total})", combined_sql
            )
        )
    return _apply_running_aggregates(
        split_into_ranges(df, groups, order, ranges), aggregates, groups, order
    )


def fill_backward(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    groups: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Fill nulls with the next non-null value in the group. Trailing nulls remain."""
    ranged_df = split_into_ranges(df, groups, order, ranges)
    return _apply_running_aggregates(
        ranged_df,
        [_build_fill_aggregate(name, order, "min") for name in columns],
        groups,
        order,
        "DESC",
    )


def fill_forward(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    groups: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Fill nulls with the previous non-null value in the group. Leading nulls remain."""
    ranged_df = split_into_ranges(df, groups, order, ranges)
    return _apply_running_aggregates(
        ranged_df,
        [_build_fill_aggregate(name, order, "max") for name in columns],
        groups,
        order,
    )


def _count(output_col: str, start: int) -> _RunningAggregate:
    combined_sql = f"{{inside}} + coalesce({{carried}}, 0) + {start - 1}"
    return _RunningAggregate(
        output_col, "count(1)", "count(1)", "sum({total})", combined_sql
    )


def _build_fill_aggregate(
    column: str, order: Sequence[str], min_or_max: str
) -> _RunningAggregate:
    value_sql = quote(column)
    return _RunningAggregate(
        column,
        f"last({value_sql}, true)",
        f"{min_or_max}_by({value_sql}, if({value_sql} IS NULL, NULL, {sort_key_sql(order)}))",
        "last({total}, true)",
        "coalesce({inside}, {carried})",
    )


def _apply_running_aggregates(
    ranged_df: DataFrame,
    aggregates: Sequence[_RunningAggregate],
    groups: Sequence[str],
    order: Sequence[str],
    direction: str = "ASC",
) -> DataFrame:
    def build_window_sql(
        partition_cols: Sequence[str], order_cols: Sequence[str], frame_end: str
    ) -> str:
        partition_by = (
            f"PARTITION BY {format_column_list(partition_cols)}"
            if partition_cols
            else ""
        )
        order_by = ", ".join(
            f"{name} {direction}" for name in quote_identifiers(order_cols)
        )
        window_frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"OVER ({partition_by} ORDER BY {order_by} {window_frame})"

    range_keys = [RANGE, *groups]
    local_window = build_window_sql(range_keys, order, "CURRENT ROW")
    carry_window = build_window_sql(groups, [RANGE], "1 PRECEDING")

    total_exprs = []
    carry_exprs = {}
    local_exprs = {}
    output_exprs = {}
    for i, agg in enumerate(aggregates):
        total_col = f"_total_{i}"
        carry_col = f"_carried_{i}"
        local_col = f"_inside_{i}"
        total_exprs.append(F.expr(f"{agg.range_total} AS {total_col}"))
        carry_exprs[carry_col] = F.expr(
            f"{agg.over_totals.format(total=total_col)} {carry_window}"
        )
        local_exprs[local_col] = F.expr(f"{agg.inside_range} {local_window}")
        output_exprs[agg.name] = F.expr(
            agg.combined.format(inside=local_col, carried=carry_col)
        )

    range_totals_df = (
        ranged_df.filter(IS_SPLIT)
        .groupBy(*quote_identifiers(range_keys))
        .agg(*total_exprs)
    )
    carry_df = range_totals_df.withColumns(carry_exprs).selectExpr(
        *quote_identifiers([*range_keys, *carry_exprs])
    )
    windowed_df = _repartition_by_range_id(ranged_df.drop(IS_SPLIT)).withColumns(
        local_exprs
    )
    joined_df = join(
        windowed_df, F.broadcast(carry_df), range_keys, "left", match_nulls=True
    )
    return joined_df.withColumns(output_exprs).drop(RANGE, *local_exprs, *carry_exprs)


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Assign integer range IDs to partitions round-robin; hash partitioning would be uneven."""
    if dict(ranged_df.dtypes)[RANGE] != "int":
        return ranged_df
    return ranged_df.repartitionById(get_parallelism(ranged_df.sparkSession), RANGE)
