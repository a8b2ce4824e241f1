"""Deduplicate a table by key.

Each function uses a single aggregation or a top-1 window, so duplicates are reduced map-side and
even a heavily skewed key shuffles only one row per task.
Null is treated as an ordinary key value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from tallymart.functions.quoting import format_column_list, quote, quote_identifiers

Order = str | Sequence[str]

KEEP_CHOICES = ("last", "first", "none")

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the last row for each key, ordered by ``order_by``.

    ``order_by`` is a single non-null column, or a list of columns in which nulls sort first.
    Rows that tie on both the key and ``order_by`` should be exact duplicates.
    """
    return _keep_one_per_key(df, keys, order_by, "max")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``."""
    return _keep_one_per_key(df, keys, order_by, "min")


def drop_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the rows whose key occurs once."""
    value_cols = quote_identifiers(name for name in df.columns if name not in keys)
    counts_df = df.groupBy(*quote_identifiers(keys)).agg(
        F.expr("count(1) AS _copies"),
        *[F.expr(f"first({name}) AS {name}") for name in value_cols],
    )
    return counts_df.filter("_copies = 1").selectExpr(*quote_identifiers(df.columns))


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Order | None, keep: str = "last"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the ``last``, ``first`` or ``none`` of the duplicate rows."""
    validate_keep(keep)
    if keep == "none":
        return drop_duplicated_keys(df, keys)
    if not order_by:
        raise ValueError(f"Keeping the {keep} row needs a column that orders the rows")
    return (
        keep_last(df, keys, order_by)
        if keep == "last"
        else keep_first(df, keys, order_by)
    )


def validate_keep(keep: str) -> None:
    """Raise ``ValueError`` unless ``keep`` is one of ``KEEP_CHOICES``."""
    if keep not in KEEP_CHOICES:
        raise ValueError(f"keep must be one of {KEEP_CHOICES}, not {keep!r}")


def order_columns(order_by: Order | None) -> list[str]:
    """Normalize ``order_by`` to a list of column names."""
    return [order_by] if isinstance(order_by, str) else list(order_by or ())


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, agg_func: str
) -> DataFrame:
    value_fields = [field for field in df.schema if field.name not in keys]
    if not value_fields:
        return df.distinct()
    sort_key = (
        quote(order_by)
        if isinstance(order_by, str)
        else f"struct({format_column_list(order_by)})"
    )

    # Per-column aggregates allow column pruning, and use hash aggregation if all are fixed-width.
    # Otherwise Spark uses sort aggregation, where one struct aggregate is cheaper than one per column.
    use_hash_agg = isinstance(order_by, str) and all(
        isinstance(f.dataType, _FIXED_WIDTH) for f in value_fields
    )
    if agg_func == "min" and keys and isinstance(order_by, str) and not use_hash_agg:
        return _keep_first_by_sorting(df, keys, order_by)

    flat_cols = [
        field.name for field in value_fields if use_hash_agg or field.name == order_by
    ]
    struct_cols = [field.name for field in value_fields if field.name not in flat_cols]
    aggs = [
        f"{agg_func}_by({name}, {sort_key}) AS {name}"
        for name in quote_identifiers(flat_cols)
    ]
    if struct_cols:
        aggs.append(
            f"{agg_func}_by(struct({format_column_list(struct_cols)}), {sort_key}) AS _row"
        )

    deduped_df = df.groupBy(*quote_identifiers(keys)).agg(*map(F.expr, aggs))
    return deduped_df.selectExpr(
        *[
            f"_row.{quote(name)}" if name in struct_cols else quote(name)
            for name in df.columns
        ]
    )


def _keep_first_by_sorting(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Emulate ``min_by`` with a window, to avoid shuffling its extra copies of ``order_by``.

    As with ``min_by``, if the selected row has a null ``order_by``, its non-key columns are null.
    """
    sort_key = F.col(quote(order_by))
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        sort_key.asc_nulls_last()
    )
    deduped_df = df.withColumn("_place", F.row_number().over(window)).filter(
        "_place = 1"
    )
    value_cols = [name for name in df.columns if name not in keys]
    return deduped_df.drop("_place").withColumns(
        {name: F.when(sort_key.isNotNull(), F.col(quote(name))) for name in value_cols}
    )
