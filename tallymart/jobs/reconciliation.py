"""Reconcile the source records of a refresh against the published tables."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote
from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNT_MART,
    ID,
    SCORE_LABELS,
    SCORES,
    get_csv_header,
    landed_spec,
    read_csv_records,
)
from tallymart.operators.clean import rename_columns
from tallymart.operators.dedup import keep_last
from tallymart.operators.joins import join_all
from tallymart.operators.union import union_all, union_labelled
from tallymart.parallel import run_parallel
from tallymart.plans.refresh import Warehouse, refresh
from tallymart.sinks.catalog import Catalog
from tallymart.sources.csv import (
    HAS_EXTRA_FIELDS,
    drop_overlong_records,
    split_fields,
    cast_fields,
)
from tallymart.workspace import materialize

# Outcomes of the records that are retained in a cleaned table.
RETAINED_OUTCOMES = ("no_id", "no_cell", "unmatched", "reported")


class ReconciliationError(RuntimeError):
    """Raised when a source's record counts do not match the published tables."""


def refresh_reconciliation(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Publish the count mart, and report whether each CSV record reached it or why it was dropped.

    Outcomes are derived from the records while the tables are built independently from the files,
    so the job fails if either side drops or adds a row.
    """
    spec = replace(CATALOGUE.only([COUNT_MART]), analyze=(), descriptions={})
    with landed_spec(spark, data_dir, spec) as staged_spec:
        warehouse = refresh(spark, staged_spec, catalog or Catalog.private(spark))

    tables = {f"{table.source}_csv": name for name, table in spec.clean_tables.items()}
    outcomes_by_source = run_parallel(
        spark,
        lambda source: _classify_record_outcomes(data_dir, warehouse, tables[source]),
        tables,
    )
    outcomes = materialize(union_labelled(outcomes_by_source, "source_table"))
    totals = outcomes.groupBy("source_table", "fate").count().collect()

    def validate_source(source: str) -> None:
        outcome_counts = Counter(
            {outcome: count for name, outcome, count in totals if name == source}
        )
        _validate_row_counts(source, outcome_counts, warehouse, tables[source])

    run_parallel(spark, validate_source, tables)
    return outcomes


def _classify_record_outcomes(
    data_dir: str, warehouse: Warehouse, table: str
) -> DataFrame:
    mart = warehouse.read(COUNT_MART)
    table_spec = CATALOGUE.tables[table]
    raw_records = read_csv_records(mart.sparkSession, data_dir, table_spec.source)
    fields = split_fields(raw_records, get_csv_header(table_spec.source))
    rows = cast_fields(
        drop_overlong_records(fields), CATALOGUE.sources[table_spec.source].columns
    )
    measures = ["votes"] if table == SCORES else []
    rows = rename_columns(rows, table_spec.rename).select(
        "record_no", *table_spec.key, *measures
    )

    has_cell = (
        F.col("score").isin(SCORE_LABELS) & F.isnotnull("votes")
        if measures
        else F.lit(True)
    )
    retained_outcome = (
        F.when(F.isnull("anime_id"), "no_id")
        .when(~has_cell.eqNullSafe(True), "no_cell")
        .when(F.isnull("in_report"), "unmatched")
        .otherwise("reported")
    )
    deduplicated = (
        keep_last(rows, table_spec.key, "record_no")
        .join(mart.selectExpr(*ID, "true AS in_report"), list(ID), "left")
        .select(
            *table_spec.key,
            F.col("record_no").alias("kept_record_no"),
            retained_outcome.alias("fate"),
        )
    )
    loaded_records = join_all(
        [rows, deduplicated], table_spec.key, match_nulls=True, crowded=[0]
    ).selectExpr(
        "record_no",
        *ID,
        "kept_record_no",
        "if(record_no = kept_record_no, fate, 'superseded') AS fate",
    )
    blank_records = raw_records.filter("trim(record) = ''").selectExpr(
        "record_no", "'blank' AS fate"
    )
    overlong_records = fields.filter(HAS_EXTRA_FIELDS).selectExpr(
        "record_no", "'over_long' AS fate"
    )
    return union_all([loaded_records, blank_records, overlong_records])


def _validate_row_counts(
    source: str, outcome_counts: Counter[str], warehouse: Warehouse, table: str
) -> None:
    cell_count_sql = " + ".join(f"count({quote(label)})" for label in SCORE_LABELS)
    count_sql = cell_count_sql if table == SCORES else "count(1)"
    [mart_count] = warehouse.read(COUNT_MART).selectExpr(count_sql).first()
    for target_table, expected, actual in (
        (
            table,
            sum(outcome_counts[outcome] for outcome in RETAINED_OUTCOMES),
            warehouse.read(table).count(),
        ),
        (COUNT_MART, outcome_counts["reported"], mart_count),
    ):
        if expected != actual:
            raise ReconciliationError(
                f"{target_table} holds {actual} records of {source}, not {expected}"
            )
