"""Ingest a disc shop's exports, which have no declared column types or date formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import is_ambiguous, parse_mixed_date
from tallymart.jobs.extracts import (
    get_csv_header,
    landed_spec,
    load_packaged_spec,
    read_csv_records,
)
from tallymart.operators.pivot import unpivot_cells
from tallymart.operators.union import union_labelled
from tallymart.plans.refresh import refresh
from tallymart.sinks.catalog import Catalog
from tallymart.sources.csv import drop_overlong_records, split_fields, cast_fields

SHOP = load_packaged_spec("shop.yml")


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings in the shop's exports and flag ambiguous or unparseable values.

    Values are grouped and counted first to avoid parsing duplicates.
    """
    values_by_source = {}
    for table in SHOP.clean_tables.values():
        fields = split_fields(
            read_csv_records(spark, data_dir, table.source),
            get_csv_header(table.source),
        )
        raw_dates = cast_fields(
            drop_overlong_records(fields), dict.fromkeys(table.dates, "string")
        )
        values_by_source[f"{table.source}_csv"] = raw_dates.unpivot(
            [], table.dates, "column_name", "raw_value"
        )

    group_keys = ["source_table", "column_name", "raw_value"]
    counts = (
        union_labelled(values_by_source, "source_table")
        .dropna()
        .groupBy(group_keys)
        .count()
    )
    outcome = (
        F.when(F.isnull("parsed_day"), "unreadable")
        .when(is_ambiguous("raw_value"), "ambiguous")
        .otherwise("read")
    )
    return counts.withColumn("parsed_day", parse_mixed_date("raw_value")).select(
        *group_keys,
        "parsed_day",
        outcome.alias("outcome"),
        F.col("count").alias("row_count"),
    )


def release_outlet_sales(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Build the shop's warehouse from its spec and return mean units per release and outlet."""
    with landed_spec(spark, data_dir, SHOP) as spec:
        warehouse = refresh(spark, spec, catalog or Catalog.private(spark))
    id_columns = ["release_id", "release_name", "released"]
    detail_columns = [
        name for name in warehouse.read("releases").columns if name not in id_columns
    ]
    report = warehouse.read("release_sales").drop(*detail_columns)
    unpivoted = unpivot_cells(report, id_columns, "mean_units").filter(
        "mean_units IS NOT NULL"
    )
    return unpivoted.selectExpr(
        "release_id",
        "string(release_name) AS release_name",
        "released",
        "label AS outlet",
        "mean_units",
    )
