"""Remove boilerplate lines that appear on many sites, such as licences and cookie notices.

A line repeated only within one site is kept, regardless of frequency. Distinct sites per line are
estimated with a HyperLogLog sketch, so even the most frequent line shuffles one small value per
task. Exact counts are computed only for lines whose estimate is within the error margin of the
threshold. Everything runs in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import quote
from tallymart.llm.documents import (
    ROW_KEY,
    WORD,
    let,
    lines,
    row_key,
    join_document_results,
)
from tallymart.workspace import WorkingTables, materialize

_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
    spare_copies: bool = False,
    count_column: str = "n_removed_lines",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from every document.

    Every row is returned with its ``text`` replaced and ``count_column`` added or replaced. Lines
    are split on line feeds and matched exactly by a 128-bit hash. Blank lines and null texts are
    preserved. Rows with a null site are cleaned but do not add to site counts. Null or duplicate
    ids and duplicate rows do not affect the result, long texts are not truncated, and empty input
    produces empty output.

    Args:
        site_column: The column that identifies a document's site.
        sketch_bits: Base-2 logarithm of the sketch size. Fewer bits require more exact counts.
        spare_copies: Keep a text unchanged if all its lines would be removed and another row, even
            a duplicate row, has the same text. Such text is treated as syndicated content, so
            deduplication can keep one copy.
    """
    with WorkingTables() as working_tables:
        occurrences = working_tables.keep(_explode_line_occurrences(docs, site_column))
        boilerplate = _find_boilerplate_hashes(
            occurrences, min_sites, sketch_bits, working_tables
        )
        removals = (
            occurrences.join(boilerplate, "line_hash", "semi")
            .groupBy(*ROW_KEY)
            .agg(F.collect_set("place").alias("places"))
        )
        if spare_copies:
            removals = removals.join(
                _count_duplicate_texts(docs).hint("rebalance"), "key_text", "left"
            )
        removals = materialize(removals)

    def build_output_columns(removal: Column) -> dict[str, Column]:
        text, positions = F.col("text"), removal["places"]
        should_remove = positions.isNotNull()
        if spare_copies:
            non_blank = F.filter(lines(text), lambda line: line.rlike(WORD))
            should_remove &= removal["copies"].isNull() | (
                F.size(positions) < F.size(non_blank)
            )
        return {
            "text": F.when(should_remove, _remove_lines_at(text, positions)).otherwise(
                text
            ),
            count_column: F.when(should_remove, F.size(positions))
            .otherwise(0)
            .cast("long"),
        }

    return join_document_results(docs, removals, build_output_columns)


def _explode_line_occurrences(docs: DataFrame, site_column: str) -> DataFrame:
    site = F.col(quote(site_column))
    site_hash = F.when(site.isNotNull(), F.xxhash64(site))
    keyed = docs.select(*row_key(), site_hash.alias("site"), "text")
    exploded = keyed.select(
        *ROW_KEY, "site", F.posexplode(lines(keyed.text)).alias("place", "line")
    )
    line_hash = F.unhex(F.md5("line")).alias("line_hash")
    return exploded.filter(F.col("line").rlike(WORD)).select(
        *ROW_KEY, "site", "place", line_hash
    )


def _count_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Return ``key_text`` and ``copies`` for each text that appears in more than one row."""
    counts = (
        docs.select(*row_key()).groupBy("key_text").agg(F.count("*").alias("copies"))
    )
    return counts.filter("copies > 1")


def _find_boilerplate_hashes(
    occurrences: DataFrame,
    min_sites: int,
    sketch_bits: int,
    working_tables: WorkingTables,
) -> DataFrame:
    """Return the ``line_hash`` of each line that appears on at least ``min_sites`` sites."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimates = occurrences.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = working_tables.keep(
        estimates.filter(F.col("sites") >= min_sites - margin)
    )

    is_certain = F.col("sites") >= min_sites + margin
    # Deduplicate by line and site first so lines repeated heavily on a few sites don't skew the join.
    line_sites = (
        occurrences.filter("site IS NOT NULL").select("line_hash", "site").distinct()
    )
    confirmed = (
        line_sites.join(candidates.filter(~is_certain), "line_hash", "semi")
        .groupBy("line_hash")
        .agg(F.count("*").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return working_tables.keep(
        candidates.filter(is_certain).union(confirmed).select("line_hash")
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def join_remaining_lines(text_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda i: text_lines[i]), "\n"
        )

    return let(lines(text), join_remaining_lines)
