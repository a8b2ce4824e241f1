"""The catalogue spec and helpers for reading its extracts from a data directory.

Each extract has three Parquet datasets: ``<name>`` is its typed history, ``<name>_next`` the next
delivery, and ``<name>_csv`` an export stored as raw CSV records. ``row_no`` and ``record_no``
define the delivery order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from importlib.resources import files

import yaml
from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.clean import clean
from tallymart.operators.histograms import build_histograms
from tallymart.parallel import run_parallel
from tallymart.plans.spec import Spec, parse_spec
from tallymart.sinks.catalog import Catalog, Namespace
from tallymart.sinks.dictionary import NOTE_COLUMNS
from tallymart.sources.ingest import Source, read_source
from tallymart.sources.records import RECORD_COLUMNS, write_raw_records
from tallymart.workspace import ScratchFolder


def load_packaged_spec(file_name: str) -> Spec:
    """Load a YAML spec bundled with this package."""
    return parse_spec(
        yaml.safe_load((files(__package__) / file_name).read_text("utf-8"))
    )


CATALOGUE = load_packaged_spec("catalogue.yml")

TITLES = "all_anime"
STATS = "stats"
SCORES = "scores"
COUNT_HISTOGRAM = "anime_votes_raw"
PERCENT_HISTOGRAM = "anime_votes_pct"
COUNT_MART = "anime_stats_and_scores_raw"
PERCENT_MART = "anime_stats_and_scores_pct"

ROW_NO = "row_no"
ID = ("anime_id",)
NEXT_DELIVERY_SUFFIX = "_next"

LIST_COUNTERS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")
COUNTERS = (*LIST_COUNTERS, "total")
SCORE_LABELS = CATALOGUE.tables[COUNT_HISTOGRAM].labels
EXTRACT_DAY = CATALOGUE.tables[COUNT_HISTOGRAM].stamp["load_date"]

# Column names for the disc shop's two exports.
SHOP_HEADERS = {
    "releases": "id,Release Name,region,dubbed,boxed,discs,price,released,load_date".split(
        ","
    ),
    "release_sales": "release_id,outlet,units,load_date".split(","),
}

# The documented airing statuses and audience ratings.
STATUSES = ("Finished Airing", "Currently Airing", "Not yet aired")
RATINGS = (
    "G - All Ages",
    "PG - Children",
    "PG-13 - Teens 13 or older",
    "R - 17+ (violence & profanity)",
    "R+ - Mild Nudity",
    "Rx - Hentai",
)


def build_typed_spec(data_dir: str, spec: Spec = CATALOGUE, delivery: str = "") -> Spec:
    """Return a copy of ``spec`` that reads the typed history.

    Pass ``delivery=NEXT_DELIVERY_SUFFIX`` to read the next delivery instead.
    """
    sources = {
        name: replace(_build_typed_source(data_dir, name, delivery), position=ROW_NO)
        for name in spec.sources
    }
    return replace(spec, sources=sources)


@contextmanager
def landed_spec(
    spark: SparkSession, data_dir: str, spec: Spec = CATALOGUE
) -> Iterator[Spec]:
    """Write the spec's CSV exports to a temporary landing directory and yield a spec that reads them."""
    with ScratchFolder(spark, "landing") as landing_dir:
        landing_spec = spec.under(landing_dir.path)

        def write_export(name: str) -> None:
            write_raw_records(
                read_csv_records(spark, data_dir, name),
                get_csv_header(name),
                landing_spec.sources[name].path,
            )

        run_parallel(spark, write_export, landing_spec.sources)
        yield landing_spec


def get_notes_source(data_dir: str) -> Source:
    """Return the source definition for the notes that document the published tables."""
    return Source(f"{data_dir}/table_notes.parquet", "parquet", NOTE_COLUMNS)


def get_csv_header(extract: str) -> list[str]:
    """Return the column names of an extract's CSV export."""
    return list(SHOP_HEADERS.get(extract) or CATALOGUE.sources[extract].columns)


def read_csv_records(spark: SparkSession, data_dir: str, extract: str) -> DataFrame:
    """Read the raw CSV records of an extract."""
    path = f"{data_dir}/{extract}_csv.parquet"
    return read_source(spark, Source(path, "parquet", RECORD_COLUMNS))


def read_raw_rows(
    spark: SparkSession, data_dir: str, table: str, delivery: str = ""
) -> DataFrame:
    """Read the typed source extract for ``TITLES``, ``STATS`` or ``SCORES`` without cleaning it."""
    return read_source(
        spark, _build_typed_source(data_dir, CATALOGUE.tables[table].source, delivery)
    )


def read_cleaned_rows(
    spark: SparkSession, data_dir: str, table: str, delivery: str = ""
) -> DataFrame:
    """Read all source rows with ``row_no``, applying renames, value mappings and date parsing."""
    rules = replace(CATALOGUE.tables[table], key=())
    return clean(read_raw_rows(spark, data_dir, table, delivery), rules)


def read_latest_rows(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    delivery: str = "",
) -> DataFrame:
    """Read the latest cleaned row per key, optionally selecting only the key and ``columns``."""
    rules = CATALOGUE.tables[table]
    rules = replace(rules, columns=columns and [*rules.key, *columns])
    return clean(read_raw_rows(spark, data_dir, table, delivery), rules, ROW_NO).drop(
        ROW_NO
    )


def read_latest_rows_with_id(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str] = (),
    delivery: str = "",
) -> DataFrame:
    """Like ``read_latest_rows``, but exclude rows with a null ``anime_id``."""
    return read_latest_rows(spark, data_dir, table, columns, delivery).filter(
        "anime_id IS NOT NULL"
    )


def build_vote_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the latest vote counts for scores 1 to 10 for each title with votes."""
    votes_df = read_latest_rows_with_id(spark, data_dir, SCORES, ["votes"])
    valid_votes_df = votes_df.filter("score BETWEEN 1 AND 10 AND votes > 0")
    return build_histograms(valid_votes_df, ID, "score", "votes", SCORE_LABELS)


def get_warehouse_namespace(spark: SparkSession, catalog: Catalog | None) -> Namespace:
    """Return the warehouse namespace in ``catalog``, defaulting to a private catalog."""
    return (catalog or Catalog.private(spark)).namespace(CATALOGUE.namespace)


def overwrite_and_read_table(
    df: DataFrame, table: str, catalog: Catalog | None
) -> DataFrame:
    """Overwrite a warehouse table with ``df`` and read it back."""
    namespace = get_warehouse_namespace(df.sparkSession, catalog)
    namespace.replace(table, df)
    return namespace.read(table)


def _build_typed_source(data_dir: str, extract: str, delivery: str) -> Source:
    columns = {ROW_NO: "bigint", **CATALOGUE.sources[extract].columns}
    return Source(f"{data_dir}/{extract}{delivery}.parquet", "parquet", columns)
