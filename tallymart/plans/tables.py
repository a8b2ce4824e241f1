"""Build DataFrames for the tables defined in a spec."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallymart.operators.clean import clean, select_columns, stamp
from tallymart.operators.joins import join_all
from tallymart.operators.pivot import pivot_mean
from tallymart.plans.spec import JoinTable, PivotTable, Spec
from tallymart.sources.positions import POSITION


def clean_tables(spec: Spec, raw_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the cleaned tables whose sources are present in ``raw_dfs``."""
    cleaned_dfs = {}
    for name, table in spec.clean_tables.items():
        if (raw_df := raw_dfs.get(table.source)) is not None:
            order_column = POSITION if POSITION in raw_df.columns else None
            cleaned_dfs[name] = clean(raw_df, table, order_column).drop(POSITION)
    return cleaned_dfs


def build_all_tables(
    spec: Spec, input_dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return ``input_dfs`` plus every pivot and join table that can be built from them."""
    dfs = dict(input_dfs)
    for name, table in spec.tables.items():
        if name in dfs or not dfs.keys() >= set(table.inputs):
            continue
        if isinstance(table, PivotTable):
            dfs[name] = _build_pivot(table, dfs[table.pivot])
        elif isinstance(table, JoinTable):
            dfs[name] = _build_join(spec, table, dfs)
    return dfs


def get_unique_key(spec: Spec, name: str) -> set[str] | None:
    """Return a table's key columns if the spec guarantees their uniqueness, otherwise ``None``."""
    table = spec.tables[name]
    if isinstance(table, JoinTable) and _find_non_unique_inputs(spec, table):
        return None
    return set(table.key) or None


def _build_pivot(table: PivotTable, long_df: DataFrame) -> DataFrame:
    wide_df = pivot_mean(long_df, table.key, table.label, table.value, table.labels)
    labels = wide_df.columns[len(table.key) :]
    columns = table.columns or [*table.key, *table.stamp, *labels]
    return select_columns(stamp(wide_df, table.stamp), columns)


def _build_join(
    spec: Spec, table: JoinTable, dfs: Mapping[str, DataFrame]
) -> DataFrame:
    input_dfs = [dfs[name] for name in table.join]
    joined_df = join_all(
        input_dfs, table.key, table.match_nulls, _find_non_unique_inputs(spec, table)
    )
    return select_columns(joined_df, table.columns) if table.columns else joined_df


def _find_non_unique_inputs(spec: Spec, table: JoinTable) -> list[int]:
    """Return the indexes of the inputs that may have multiple rows per join key."""
    keys = [get_unique_key(spec, name) for name in table.join]
    return [
        index for index, key in enumerate(keys) if not (key and key <= set(table.key))
    ]
