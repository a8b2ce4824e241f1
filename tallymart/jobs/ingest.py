"""Ingest and profile the CSV exports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymart.jobs.extracts import (
    CATALOGUE,
    SCORES,
    STATS,
    TITLES,
    get_csv_header,
    landed_spec,
    read_csv_records,
    overwrite_and_read_table,
)
from tallymart.operators.union import union_labelled
from tallymart.parallel import run_parallel
from tallymart.plans.tables import clean_tables
from tallymart.sinks.catalog import Catalog
from tallymart.sources.csv import (
    drop_overlong_records,
    infer_types,
    read_fields,
    read_header,
    split_fields,
    find_unparseable_values,
)
from tallymart.sources.ingest import Source, count_csv_sources, read_sources
from tallymart.sources.records import summarize_line_breaks, find_malformed_records
from tallymart.workspace import materialize, new_scratch_path


def load_titles(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Load the titles export into ``all_anime``, keeping each title's last accepted record."""
    return _load_table(spark, data_dir, TITLES, catalog)


def load_stats(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Load the list-counter export into ``stats``, keeping each title's last accepted record."""
    return _load_table(spark, data_dir, STATS, catalog)


def load_scores(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Load the votes export into ``scores``, keeping the last record per title and score."""
    return _load_table(spark, data_dir, SCORES, catalog)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each export column, ignoring the declared schema.

    Inference scans every accepted record, so a single nonconforming value widens the type.
    """
    with _stage_exports(spark, data_dir) as sources:

        def infer_source_types(name: str) -> DataFrame:
            path = sources[name].path
            return infer_types(
                drop_overlong_records(
                    read_fields(spark, path, read_header(spark, path))
                )
            )

        return materialize(
            union_labelled(
                run_parallel(spark, infer_source_types, sources), "source_table"
            )
        )


def csv_bad_records(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """List the malformed records that loading skips or pads, and quarantine the skipped ones.

    Skipped records are written for repair to the new directory ``quarantine``, by default a shared scratch path.
    """
    malformed_by_source = {
        f"{name}_csv": find_malformed_records(
            read_csv_records(spark, data_dir, name), len(get_csv_header(name))
        )
        for name in CATALOGUE.sources
    }
    bad_records = materialize(union_labelled(malformed_by_source, "source_table"))
    bad_records.filter("handling = 'skipped'").write.parquet(
        quarantine or new_scratch_path(spark, "quarantine")
    )
    return bad_records


def csv_multi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each configured export independently and count its records.

    Reviews are delivered intermittently, so a missing file is reported without failing the job.
    """
    reviews = "anime_reviews_csv", Source(
        f"{data_dir}/anime_reviews.csv", optional=True
    )
    with _stage_exports(spark, data_dir) as sources:
        titles, *other_sources = sources.items()
        return materialize(
            count_csv_sources(spark, dict([titles, reviews, *other_sources]))
        )


def csv_unreadable_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unparseable values in numeric fields, such as ``12k``, that load as null."""
    unparseable_by_source = {}
    for name, source in CATALOGUE.sources.items():
        fields = drop_overlong_records(
            split_fields(read_csv_records(spark, data_dir, name), get_csv_header(name))
        )
        unparseable_by_source[f"{name}_csv"] = find_unparseable_values(
            fields, source.columns, "record_no"
        )
    report = union_labelled(unparseable_by_source, "source_table")
    return report.withColumnRenamed("first_position", "first_record_no")


def csv_line_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's records that span multiple lines or contain only control characters.

    An export without any can be declared ``multiline: false``, which lets Spark split its files.
    """
    summaries = {
        f"{name}_csv": summarize_line_breaks(read_csv_records(spark, data_dir, name))
        for name in CATALOGUE.sources
    }
    return union_labelled(summaries, "source_table")


def _load_table(
    spark: SparkSession, data_dir: str, table: str, catalog: Catalog | None
) -> DataFrame:
    with landed_spec(spark, data_dir, CATALOGUE.only([table])) as spec:
        return overwrite_and_read_table(
            clean_tables(spec, read_sources(spark, spec.sources))[table], table, catalog
        )


@contextmanager
def _stage_exports(spark: SparkSession, data_dir: str) -> Iterator[dict[str, Source]]:
    with landed_spec(spark, data_dir) as spec:
        yield {f"{name}_csv": source for name, source in spec.sources.items()}
