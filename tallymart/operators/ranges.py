"""Assign rows to ordered ranges of roughly equal size without shuffling them.

Range boundaries are computed from a sample and embedded in the plan as literals. A row's range
therefore depends only on its own values and is deterministic across passes and task retries. A poor
sample can make the ranges uneven but does not affect correctness.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallymart.functions.quoting import format_column_list, quote_identifiers

RANGE = "_range"
IS_SPLIT = "_is_cut"

MAX_RANGES = 1 << 15
ROWS_PER_RANGE = 2_000_000

_RANGES_PER_CORE = 4
_SAMPLES_PER_RANGE = 20


def split_into_ranges(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add the ``RANGE`` and ``IS_SPLIT`` columns, based on ascending ``groups + order``.

    ``RANGE`` is non-decreasing in that order, and a large group can span several ranges.
    ``IS_SPLIT`` flags the rows of groups that contain a boundary; every other group lies within one
    range. By default the number of ``ranges`` scales with the row count and the cluster size.
    """
    sort_key = F.expr(sort_key_sql([*groups, *order]))
    sort_keys_df = df.select(sort_key.alias("place"))
    boundaries_type = ArrayType(sort_keys_df.schema["place"].dataType).toNullable()
    boundaries = _cut_points(sort_keys_df, boundaries_type, groups, ranges)
    split_group_hashes = ", ".join(
        sorted({f"{boundary.group_hash}L" for boundary in boundaries})
    )
    ranged_df = df.withColumns(
        {
            "_place": sort_key.cast(boundaries_type.elementType),
            RANGE: F.lit(0),
            IS_SPLIT: F.expr(
                f"{_group_hash_sql(groups)} IN ({split_group_hashes})"
                if boundaries
                else "false"
            ),
        }
    )

    # Binary search the boundaries, computing one bit of the range ID per tree level. Unrolling the
    # search keeps it inside whole-stage codegen. Each step goes through a single-row explode,
    # because the optimizer would inline plain columns into an expression of exponential size.
    for height in reversed(range(len(boundaries).bit_length())):
        level_json = ",".join(
            boundary.json for boundary in boundaries[(1 << height) - 1 :: 2 << height]
        )
        ranged_df = ranged_df.withColumn(
            "_level", F.from_json(F.lit(f"[{level_json}]"), boundaries_type)
        ).withColumn(
            RANGE,
            F.expr(
                f"explode(array(2 * {RANGE} + if(get(_level, {RANGE}) <= _place, 1, 0)))"
            ),
        )
    return ranged_df.drop("_level", "_place")


def sort_key_sql(columns: Sequence[str]) -> str:
    """Return SQL for a sort key over ``columns``, avoiding struct overhead for a single column."""
    return (
        format_column_list(columns)
        if len(columns) == 1
        else f"struct({format_column_list(columns)})"
    )


def _cut_points(
    sort_keys_df: DataFrame,
    boundaries_type: ArrayType,
    groups: Sequence[str],
    ranges: int | None,
) -> list[Row]:
    """Return fewer than ``ranges`` sorted boundaries as rows of ``json`` and ``group_hash``.

    The hash is computed after a JSON round trip, since rows are compared to the parsed value.
    """
    row_count = sort_keys_df.count()
    if ranges is None:
        num_cores = sort_keys_df.sparkSession.sparkContext.defaultParallelism
        ranges = max(
            _RANGES_PER_CORE * num_cores, math.ceil(row_count / ROWS_PER_RANGE)
        )
    ranges = min(ranges, MAX_RANGES)

    is_boundary = f"n > 0 AND n * {ranges}L % size(sample) < {ranges}"
    return (
        sort_keys_df.sample(
            fraction=min(1.0, ranges * _SAMPLES_PER_RANGE / max(row_count, 1)), seed=1
        )
        .selectExpr("sort_array(collect_list(place)) AS sample")
        .selectExpr(f"explode(filter(sample, (place, n) -> {is_boundary})) AS place")
        .selectExpr("to_json(array(place)) AS listed")
        .withColumn("cut", F.from_json("listed", boundaries_type))
        .selectExpr(
            "substring(listed, 2, length(listed) - 2) AS json",
            f"{_group_hash_sql(groups, 'cut[0].')} AS group_hash",
        )
        .collect()
    )


def _group_hash_sql(groups: Sequence[str], prefix: str = "") -> str:
    return (
        f"xxhash64({', '.join(prefix + name for name in quote_identifiers(groups))})"
        if groups
        else "0L"
    )
