"""Union multiple DataFrames by column name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallymart.functions.quoting import literal, quote


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_all``, but prepend ``label_col`` with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {quote(label_col)}", "*")
        for name, df in dfs.items()
    )
