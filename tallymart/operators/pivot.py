"""Reshape tables between long format and wide format (one column per label)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallymart.functions.quoting import literal, quote, quote_identifiers


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    value_col: str,
    labels: Sequence[object] = (),
) -> DataFrame:
    """Pivot to one row per key with the mean of ``value_col`` for each label, or null if absent.

    Rows with a missing key, label or value are ignored. A key that has only unlisted labels gets a
    row of nulls. Labels are interpreted as the label column's type. If ``labels`` is omitted, an
    extra pass collects them in ascending order and fails if there are more than
    ``spark.sql.pivotMaxValues``.
    """
    long_df = df.selectExpr(
        *quote_identifiers(keys),
        f"{quote(label_col)} AS _label",
        f"CAST({quote(value_col)} AS DOUBLE) AS _value",
    ).dropna()
    label_type = long_df.schema["_label"].dataType

    def build_mean_expr(label: object) -> Column:
        label_sql = literal(label)
        if isinstance(label, str) or not isinstance(label_type, IntegralType):
            label_sql = f"try_cast(string({label_sql}) AS {label_type.simpleString()})"
        return F.expr(f"avg(if(_label = {label_sql}, _value, NULL))").alias(str(label))

    mean_exprs = [
        build_mean_expr(label)
        for label in labels or _collect_distinct_labels(long_df, label_col)
    ]
    if not mean_exprs:
        return long_df.selectExpr(*quote_identifiers(keys)).distinct()
    return long_df.groupBy(*quote_identifiers(keys)).agg(*mean_exprs)


def unpivot_cells(wide_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot to one row per cell, keeping nulls: keys, ``label``, ``label_no``, ``value_col``."""
    labels = [name for name in wide_df.columns if name not in keys]
    cell_type = f"STRUCT<label: STRING, label_no: INT, {quote(value_col)}: DOUBLE>"
    cells_sql = ", ".join(
        f"CAST(struct({literal(name)}, {label_no}, {quote(name)}) AS {cell_type})"
        for label_no, name in enumerate(labels, start=1)
    )
    return wide_df.selectExpr(
        *quote_identifiers(keys),
        f"inline(CAST(array({cells_sql}) AS ARRAY<{cell_type}>))",
    )


def _collect_distinct_labels(long_df: DataFrame, label_col: str) -> list[str]:
    max_labels = int(long_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    sorted_labels_df = (
        long_df.select("_label").distinct().orderBy("_label").limit(max_labels + 1)
    )
    labels = [
        label for (label,) in sorted_labels_df.selectExpr("string(_label)").collect()
    ]
    if len(labels) > max_labels:
        raise ValueError(
            f"{label_col} has more values than spark.sql.pivotMaxValues allows: {max_labels}"
        )
    return labels
