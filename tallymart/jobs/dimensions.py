"""A star schema over the extracts: calendar attributes, a title dimension and a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import calendar_fields
from tallymart.jobs.extracts import (
    CATALOGUE,
    COUNTERS,
    ID,
    NEXT_DELIVERY_SUFFIX,
    ROW_NO,
    STATS,
    TITLES,
    get_warehouse_namespace,
    read_latest_rows_with_id,
    read_cleaned_rows,
    overwrite_and_read_table,
)
from tallymart.operators.calendar import DAY, DAY_KEY, UNKNOWN_KEY
from tallymart.operators.joins import join_dimension
from tallymart.operators.keys import upsert_dimension, create_dimension
from tallymart.sinks.catalog import Catalog

TITLE_DIMENSION = "dim_title"
TITLE_KEY = "title_key"


def premiere_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar attributes for each snapshot's premiere date, even outside the calendar range."""
    premieres_df = read_cleaned_rows(spark, data_dir, TITLES).selectExpr(
        ROW_NO, f"aired_from AS {DAY}"
    )
    return premieres_df.withColumns(calendar_fields(DAY))


def calendar_activity(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Reload the date dimension and return it with daily premiere and finale counts.

    The result can be grouped by any calendar attribute. Null and out-of-range dates map to the
    unknown member, so each count column sums to the number of titles.
    """
    calendar = CATALOGUE.calendar
    namespace = (catalog or Catalog.private(spark)).namespace(calendar.namespace)
    namespace.reload(
        calendar.name, calendar.dimension(spark), key=[DAY_KEY], lookup_by=[DAY]
    )
    counts_df = (
        read_latest_rows_with_id(spark, data_dir, TITLES, ["aired_from", "aired_to"])
        .withColumns(
            {name: calendar.key_of(name) for name in ("aired_from", "aired_to")}
        )
        .unpivot(ID, ["aired_from", "aired_to"], "event", DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(
            F.expr("count_if(event = 'aired_from') AS premiere_count"),
            F.expr("count_if(event = 'aired_to') AS finale_count"),
        )
    )
    activity_df = namespace.read(calendar.name).join(counts_df, DAY_KEY, "left")
    return activity_df.fillna(0, ["premiere_count", "finale_count"])


def title_dimension(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Upsert the next delivery into the title dimension, creating it first if needed.

    Surrogate keys are consecutive, and 1 is the unknown member. Existing titles keep their keys
    and have their names overwritten (SCD Type 1).
    """
    namespace = get_warehouse_namespace(spark, catalog)
    if not namespace.recover(TITLE_DIMENSION):
        history_df = read_latest_rows_with_id(spark, data_dir, TITLES, ["anime_title"])
        namespace.reload(
            TITLE_DIMENSION,
            create_dimension(history_df, *ID, TITLE_KEY),
            key=[TITLE_KEY],
        )

    delivery_df = read_latest_rows_with_id(
        spark, data_dir, TITLES, ["anime_title"], NEXT_DELIVERY_SUFFIX
    )
    merged_df = upsert_dimension(
        namespace.read(TITLE_DIMENSION), delivery_df, *ID, TITLE_KEY
    )
    namespace.reload(TITLE_DIMENSION, merged_df, key=[TITLE_KEY])
    return namespace.read(TITLE_DIMENSION)


def stats_fact_table(
    spark: SparkSession, data_dir: str, catalog: Catalog | None = None
) -> DataFrame:
    """Write every counter snapshot with foreign keys to the title and date dimensions.

    A title or date with no match in its dimension gets the unknown member's key.
    """
    calendar = CATALOGUE.calendar
    title_dim_df = create_dimension(
        read_latest_rows_with_id(spark, data_dir, TITLES, ["aired_from"]),
        *ID,
        TITLE_KEY,
    )
    fact_df = (
        join_dimension(read_cleaned_rows(spark, data_dir, STATS), title_dim_df, ID)
        .withColumns(
            {
                "load_day_key": calendar.key_of("load_date"),
                "premiere_day_key": calendar.key_of("aired_from"),
            }
        )
        .selectExpr(
            ROW_NO,
            f"coalesce({TITLE_KEY}, {UNKNOWN_KEY}) AS {TITLE_KEY}",
            "load_day_key",
            "premiere_day_key",
            *COUNTERS,
        )
    )
    return overwrite_and_read_table(fact_df, "fact_stats", catalog)
