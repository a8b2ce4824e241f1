"""Primary key validation and surrogate keys, which Parquet tables do not support natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.quoting import create_literal_df, quote, quote_identifiers
from tallymart.operators.calendar import UNKNOWN_KEY
from tallymart.operators.sequence import number_rows
from tallymart.workspace import materialize

# A shuffle partition is skewed if its row count would exceed this multiple of the mean.
_SKEW_FACTOR = 1.25


class KeyViolationError(ValueError):
    """Raised when a primary key has duplicate or null values."""


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``KeyViolationError`` unless ``keys`` is unique and non-null."""
    key_counts_df = df.groupBy(*quote_identifiers(keys)).agg(
        F.expr("count(1) AS row_count")
    )
    if violation := key_counts_df.filter(
        f"row_count > 1 OR {_any_null_sql(keys)}"
    ).first():
        raise KeyViolationError(
            f"{list(keys)} is no primary key, for example {violation.asDict()}"
        )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return each duplicate or null key with its row count and number of distinct versions.

    Rows are shuffled once, by the first key column, so that rows ingested together stay together
    and compress well. That column is scanned first to detect partitions skewed by hot keys. If
    there are any, an extra scan reads their rows and aggregates them across the whole cluster.
    """
    first_key = quote(keys[0])
    is_skewed = _in_skewed_partition(df, first_key)
    unskewed_counts_df = _count_versions_by_rank(
        df.filter(~is_skewed).repartition(first_key), keys, position_col
    )
    skewed_counts_df = _count_versions_two_stage(
        df.filter(is_skewed), keys, position_col
    )
    metric_cols = ["row_count", "version_count", "last_position"]
    return (
        unskewed_counts_df.unionByName(skewed_counts_df)
        .selectExpr(
            *quote_identifiers(keys), f"{_any_null_sql(keys)} AS has_null", *metric_cols
        )
        .filter("row_count > 1 OR has_null")
    )


def create_dimension(
    members_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return the unknown row plus the members, with dense surrogate keys in ``natural_key`` order.

    ``members_df`` must have one row per non-null natural key.
    """
    unknown_df = create_literal_df(
        members_df.sparkSession, [(UNKNOWN_KEY,)], {surrogate_key: "bigint"}
    )
    keyed_df = number_rows(
        materialize(members_df), surrogate_key, [natural_key], start=UNKNOWN_KEY + 1
    )
    return unknown_df.unionByName(keyed_df, allowMissingColumns=True)


def upsert_dimension(
    dimension_df: DataFrame, members_df: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Upsert members (SCD Type 1). Existing ones keep their keys; new ones get the next keys."""
    attribute_cols = quote_identifiers(
        name for name in members_df.columns if name != natural_key
    )
    key_col = quote(surrogate_key)
    updates_df = members_df.selectExpr(quote(natural_key), "struct(*) AS _new")
    merged_df = materialize(
        dimension_df.join(updates_df, natural_key, "full").selectExpr(
            key_col,
            quote(natural_key),
            *[
                f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                for name in attribute_cols
            ],
        )
    )
    (max_key,) = dimension_df.selectExpr(
        f"coalesce(max({key_col}), {UNKNOWN_KEY})"
    ).first()
    new_members_df = merged_df.filter(f"{key_col} IS NULL").drop(surrogate_key)
    keyed_df = number_rows(
        new_members_df, surrogate_key, [natural_key], start=max_key + 1
    )
    return merged_df.filter(f"{key_col} IS NOT NULL").unionByName(keyed_df)


def _in_skewed_partition(df: DataFrame, column: str) -> Column:
    """Return a predicate for rows that a shuffle by ``column`` would send to a skewed partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash(column), F.lit(num_partitions))
    partition_sizes = dict(df.groupBy(partition_id).count().collect())
    skew_threshold = _SKEW_FACTOR * sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [i for i, size in partition_sizes.items() if size > skew_threshold]
    )


def _count_versions_by_rank(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Count each key's distinct versions as the highest dense rank of its rows by content."""
    content_cols = [name for name in df.columns if name != position_col]
    rank_window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        *quote_identifiers(content_cols)
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.select(
        *quote_identifiers(keys),
        F.count("*").over(unbounded_window).alias("row_count"),
        F.dense_rank().over(rank_window).alias("version_count"),
        F.max(quote(position_col)).over(unbounded_window).alias("last_position"),
        F.row_number().over(rank_window).alias("_place"),
    )
    return ranked_df.filter("_place = row_count").drop("_place")


def _count_versions_two_stage(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Aggregate duplicates, then count by key. Uses two shuffles to spread hot keys over tasks."""
    content_cols = [name for name in df.columns if name != position_col]
    return (
        df.groupBy(*quote_identifiers(content_cols))
        .agg(
            F.expr("count(1) AS _copies"),
            F.expr(f"max({quote(position_col)}) AS _last"),
        )
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.expr("sum(_copies) AS row_count"),
            F.expr("count(1) AS version_count"),
            F.expr("max(_last) AS last_position"),
        )
    )


def _any_null_sql(keys: Sequence[str]) -> str:
    return (
        "(" + " OR ".join(f"{name} IS NULL" for name in quote_identifiers(keys)) + ")"
    )
