"""Salt hot join keys to distribute their rows across tasks.

Adaptive query execution (AQE) can split a skewed join only when both sides come directly from a
shuffle, which is not the case when one side was just aggregated to one row per key. Salting works
for any plan. It also forces a shuffle on both sides, so AQE can handle any remaining skew.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import suppress
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tallymart.functions.quoting import format_column_list, quote, quote_identifiers

MAX_HOT_KEYS = 100

_SALT_HASH = "_draw"
_MAX_TRACKED_KEYS = 1000
_SALTS_PER_PARTITION = 4


def salt_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], crowded: Collection[int]
) -> tuple[list[DataFrame], list[str]]:
    """Return the salted DataFrames and the names of their salt columns.

    ``crowded`` lists the indexes of the DataFrames that may be skewed. In those, each row of a hot
    key gets one salt value; in the others, that key's rows are replicated for every salt value.
    Joining on keys and salts therefore returns the same rows as joining on the keys alone.
    """
    if not crowded:
        return list(dfs), []
    hashed_dfs = [
        _with_salt_hash(df) if side in crowded else df for side, df in enumerate(dfs)
    ]
    dfs = _with_common_key_types(hashed_dfs, keys)
    salt_counts_by_side = {
        side: _estimate_salt_counts(dfs[side], keys) for side in crowded
    }
    hot_side_counts = Counter(
        key_hash
        for salt_counts in salt_counts_by_side.values()
        for key_hash in salt_counts
    )

    salted_dfs, salt_cols = list(dfs), []
    for skewed_side, salt_counts in salt_counts_by_side.items():
        if not salt_counts:
            continue
        # Salt counts multiply when a key is hot on several sides, so each side needs fewer salts.
        map_entries = ", ".join(
            f"{key_hash}L, {math.ceil(count ** (1 / hot_side_counts[key_hash]))}L"
            for key_hash, count in salt_counts.items()
        )
        salt_count_sql = f"coalesce(try_element_at(map({map_entries}), xxhash64({format_column_list(keys)})), 1L)"
        row_salt = F.expr(f"pmod({_SALT_HASH}, {salt_count_sql})")
        exploded_salts = F.expr(f"explode(sequence(0L, {salt_count_sql} - 1))")
        salt_cols.append(f"_salt_{skewed_side}")
        salted_dfs = [
            df.withColumn(
                salt_cols[-1], row_salt if side == skewed_side else exploded_salts
            )
            for side, df in enumerate(salted_dfs)
        ]
    return [df.drop(_SALT_HASH) for df in salted_dfs], salt_cols


def _estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its number of salt values, based on approximate key counts."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_count, top_keys = df.selectExpr(
        "count(1)",
        f"approx_top_k(xxhash64({format_column_list(keys)}), {MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})",
    ).first()
    salt_counts = {
        key_hash: count * num_partitions * _SALTS_PER_PARTITION // row_count
        for key_hash, count in top_keys
    }
    return {key_hash: count for key_hash, count in salt_counts.items() if count > 1}


def _with_common_key_types(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Widen key types as the join would, since equal values of different types hash differently."""
    if len({tuple(df.schema[key].dataType for key in keys) for df in dfs}) == 1:
        return list(dfs)
    widened_df = reduce(
        lambda a, b: a.union(b), (df.select(*quote_identifiers(keys)) for df in dfs)
    )
    casts = {
        field.name: F.col(quote(field.name)).cast(field.dataType)
        for field in widened_df.schema
    }
    return [df.withColumns(casts) for df in dfs]


def _with_salt_hash(df: DataFrame) -> DataFrame:
    """Add the hash used to derive salts. Unlike a random value, it is deterministic on retry.

    Rows read directly from Parquet are hashed by file name and row index, so duplicate rows are
    also spread across salts.
    """
    hashable_cols = quote_identifiers(
        field.name for field in df.schema if not isinstance(field.dataType, MapType)
    )
    with suppress(AnalysisException):
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            _SALT_HASH, F.xxhash64(metadata["file_name"], metadata["row_index"])
        )
    return df.withColumn(_SALT_HASH, F.xxhash64(*hashable_cols))
