"""Merge an incoming batch into existing rows. Key matching is null-safe; merges are idempotent."""

from __future__ import annotations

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
from tallymart.operators.joins import join


def upsert_latest(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Keep the latest row per key, ordered by ``newest_by``. Ties resolve to the incoming row."""
    combined_df = existing_df.withColumn("_delivered", F.lit(False)).unionByName(
        incoming_df.withColumn("_delivered", F.lit(True))
    )
    return keep_last(combined_df, keys, [*newest_by, "_delivered"]).drop("_delivered")


def detect_changes(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each incoming key as ``new``, ``changed`` or ``same`` and list the changed columns.

    Both inputs must have one row per key. ``changed_columns`` is a comma-separated list of names.
    """
    value_cols = [name for name in incoming_df.columns if name not in keys]
    changed_cols_sql = ", ".join(
        f"if({quote(name)} <=> _old.{quote(name)}, NULL, {literal(name)})"
        for name in value_cols
    )
    previous_df = existing_df.selectExpr(
        *quote_identifiers(keys), f"struct({format_column_list(value_cols)}) AS _old"
    )
    return (
        join(incoming_df, previous_df, keys, "left", match_nulls=True)
        .withColumn(
            "_changes",
            F.expr(f"if(_old IS NULL, NULL, concat_ws(',', {changed_cols_sql}))"),
        )
        .selectExpr(
            *quote_identifiers(keys),
            """CASE WHEN _changes IS NULL THEN 'new'
                    WHEN _changes = '' THEN 'same'
                    ELSE 'changed' END AS change_kind""",
            "nullif(_changes, '') AS changed_columns",
        )
    )
