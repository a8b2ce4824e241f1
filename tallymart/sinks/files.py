"""Sorted CSV exports that round-trip without data loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions.quoting import quote_identifiers
from tallymart.operators.sequence import number_rows_across_parts
from tallymart.sources.csv import QUOTE_OPTIONS
from tallymart.sources.positions import file_sort_key
from tallymart.workspace import unique_name

# Spark pads part file numbers to five digits. Beyond that, name order differs from task order.
MAX_ORDERED_FILES = 100_000

_CSV_WRITE_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_for_export(
    df: DataFrame, order_by: Sequence[Column], num_files: int | None = None
) -> DataFrame:
    """Sort rows so that the output is globally ordered when files are read in name order."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if num_files is None and shuffle_partitions <= MAX_ORDERED_FILES:
        return df.orderBy(*order_by)
    partitioned_df = df.repartitionByRange(
        min(num_files or shuffle_partitions, MAX_ORDERED_FILES), *order_by
    )
    return partitioned_df.sortWithinPartitions(*order_by)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write CSV files with headers to a new directory, ascending by ``order_by`` with nulls last.

    Nulls are written as empty fields and empty strings as ``""``.
    """
    sorted_df = sort_for_export(
        df, [F.asc_nulls_last(name) for name in quote_identifiers(order_by)]
    )
    sorted_df.write.options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=0).csv(path)


def read_export(
    spark: SparkSession, path: str, schema: StructType, row_number_column: str
) -> DataFrame:
    """Read a CSV export, adding each record's 1-based position as ``row_number_column``."""
    # Use a null sentinel that matches no real value, so only unquoted empty fields read as null.
    reader = spark.read.options(
        **_CSV_WRITE_OPTIONS, multiLine=True, nullValue=unique_name("null")
    )
    raw_df = reader.schema(schema).csv(path, mode="FAILFAST")
    with_position_df = raw_df.withColumns(
        {"_file": file_sort_key(raw_df), "_line": F.monotonically_increasing_id()}
    )
    numbered_df = number_rows_across_parts(
        with_position_df, row_number_column, "_file", ["_line"]
    )
    return numbered_df.selectExpr(
        *quote_identifiers([row_number_column, *schema.names])
    )
