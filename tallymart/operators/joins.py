"""Equi-joins that return each join key once and resolve duplicate column names consistently."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote
from tallymart.operators.clean import rename_columns
from tallymart.operators.skew import salt_hot_keys


def join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys``. Columns present on both sides take the left value, even when it is null.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``match_nulls`` to compare
    keys with null-safe equality.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot give the left side precedence")
    left_value_cols = set(left.columns).difference(keys)
    if duplicate_cols := [name for name in right.columns if name in left_value_cols]:
        right = right.drop(*duplicate_cols)
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(rename_columns(right, aliases), F.expr(join_condition), how).drop(
        *aliases.values()
    )


def join_all(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    match_nulls: bool = False,
    crowded: Collection[int] = (),
) -> DataFrame:
    """Inner-join DataFrames on the same keys; earlier ones take precedence for shared columns.

    Duplicate keys fan out. ``crowded`` lists the indexes of the DataFrames that may be skewed;
    their hot keys are salted.
    """
    (joined_df, *other_dfs), salt_cols = salt_hot_keys(dfs, keys, crowded)
    for other_df in other_dfs:
        joined_df = join(
            joined_df, other_df, [*keys, *salt_cols], match_nulls=match_nulls
        )
    return joined_df.drop(*salt_cols) if salt_cols else joined_df


def join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a dimension with one row per key, salting the fact table's hot keys."""
    (fact_df, dimension_df), salt_cols = salt_hot_keys(
        [fact_df, dimension_df], keys, crowded=[0]
    )
    return join(fact_df, dimension_df, [*keys, *salt_cols], how).drop(*salt_cols)
