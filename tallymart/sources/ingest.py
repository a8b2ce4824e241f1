"""Load a set of named sources, each as a separate DataFrame."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.quoting import format_ddl, literal, create_literal_df
from tallymart.operators.union import union_all
from tallymart.parallel import run_parallel
from tallymart.sources.csv import HAS_EXTRA_FIELDS, read_csv, read_fields, read_header
from tallymart.sources.positions import POSITION

log = logging.getLogger(__name__)


class MissingSourceError(FileNotFoundError):
    """Raised when the path of a required source does not exist."""


@dataclass(frozen=True)
class Source:
    """The location and read options of an extract.

    Attributes:
        path: A file, a directory or a glob.
        format: ``csv``, or any other format that Spark reads.
        columns: Column types by name. For CSV, the types of undeclared columns are inferred.
        position: A non-null column that defines the source order. CSV defaults to file order.
        optional: Whether to skip the source if its path does not exist.
        multiline: Whether quoted CSV fields may contain line breaks. Multiline files cannot be
            split across tasks.
        loose_quotes: Whether to allow text after a closing quote, even in a multiline field.
        infer_flags: Whether a CSV column of only ``true`` and ``false`` is inferred as boolean.
    """

    path: str
    format: str = "csv"
    columns: Mapping[str, str] = field(default_factory=dict)
    position: str | None = None
    optional: bool = False
    multiline: bool = True
    loose_quotes: bool = False
    infer_flags: bool = False


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source, including a ``POSITION`` column if its row order is known."""
    if source.format == "csv":
        options = source.multiline, source.loose_quotes, source.infer_flags
        df = read_csv(spark, source.path, source.columns, *options)
    else:
        df = spark.read.load(
            source.path, source.format, format_ddl(source.columns) or None
        )
    if not source.position:
        return df
    if source.position not in df.columns:
        raise ValueError(f"{source.path} has no position column {source.position}")
    return df.drop(POSITION).withColumnRenamed(source.position, POSITION)


def read_sources(
    spark: SparkSession, sources: Mapping[str, Source]
) -> dict[str, DataFrame]:
    """Return DataFrames by source name, skipping missing optional sources."""
    return _load_available_sources(
        spark, sources, lambda source: read_source(spark, source)
    )


def count_csv_sources(spark: SparkSession, sources: Mapping[str, Source]) -> DataFrame:
    """Return whether each CSV source exists, with its column, accepted and skipped row counts."""

    def count_records(source: Source) -> DataFrame:
        header = read_header(spark, source.path, source.multiline)
        fields_df = read_fields(
            spark, source.path, header, source.multiline, source.loose_quotes
        )
        return fields_df.selectExpr(
            "true AS was_found",
            f"{len(header)} AS column_count",
            f"count_if(NOT {HAS_EXTRA_FIELDS}) AS row_count",
            f"count_if({HAS_EXTRA_FIELDS}) AS skipped_count",
        )

    counts_by_source = _load_available_sources(spark, sources, count_records)
    count_schema = {
        "column_count": "int",
        "row_count": "bigint",
        "skipped_count": "bigint",
    }
    missing_source_df = create_literal_df(
        spark, [(False, None, None, None)], {"was_found": "boolean", **count_schema}
    )
    return union_all(
        counts_by_source.get(name, missing_source_df).selectExpr(
            f"{literal(name)} AS source_name", f"{source_no} AS source_no", "*"
        )
        for source_no, name in enumerate(sources, start=1)
    )


def _load_available_sources(
    spark: SparkSession,
    sources: Mapping[str, Source],
    read_fn: Callable[[Source], DataFrame],
) -> dict[str, DataFrame]:
    """Load sources in parallel, skipping missing optional paths. Any other error fails the job."""

    def try_read(name: str) -> DataFrame | None:
        source = sources[name]
        try:
            return read_fn(source)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            if not source.optional:
                raise MissingSourceError(
                    f"Source {name} is missing: {source.path}"
                ) from error
            log.warning(
                "Skipping the optional source %s: %s is missing", name, source.path
            )
            return None

    source_dfs = run_parallel(spark, try_read, sources)
    return {name: df for name, df in source_dfs.items() if df is not None}
