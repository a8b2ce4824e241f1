"""Write and profile tables of raw CSV records with ``record_no`` and ``record`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, create_literal_df
from tallymart.functions.records import field_count
from tallymart.sinks.files import sort_for_export

RECORD_COLUMNS = {"record_no": "bigint", "record": "string"}

# The low 33 bits of this ID are the row index within a task, and each task writes one file.
_FIRST_IN_FILE = "shiftleft(monotonically_increasing_id(), 31) = 0"


def write_raw_records(
    records_df: DataFrame,
    header: Sequence[str],
    output_dir: str,
    files: int | None = None,
) -> None:
    """Write the records unchanged to a new directory of CSV files, each with the header.

    Reading the files in name order yields the records in ``record_no`` order. ``files`` sets the
    number of output files, which otherwise depends on the data size.
    """
    # A null sentinel row sorts first, so the header is written even for an empty export.
    sentinel_df = create_literal_df(
        records_df.sparkSession, [(None, None)], RECORD_COLUMNS
    )
    export_df = records_df.select(*RECORD_COLUMNS).union(sentinel_df)
    header_sql = f"if({_FIRST_IN_FILE}, {literal(','.join(header))}, NULL)"
    lines_df = sort_for_export(
        export_df, [F.asc_nulls_first("record_no")], files
    ).selectExpr(f"concat_ws('\\n', {header_sql}, record)")
    lines_df.write.option("maxRecordsPerFile", 0).text(output_dir)


def find_malformed_records(records_df: DataFrame, width: int) -> DataFrame:
    """Return the non-blank records that do not have ``width`` fields.

    Adds ``field_count`` and ``handling``, which says whether the reader skips or pads the record.
    """
    return (
        records_df.filter("trim(record) <> ''")
        .withColumn("field_count", field_count("record"))
        .filter(f"field_count <> {width}")
        .withColumn(
            "handling", F.expr(f"if(field_count > {width}, 'skipped', 'padded')")
        )
    )


def summarize_line_breaks(records_df: DataFrame) -> DataFrame:
    """Count the records that a line-based reader would split or drop.

    Such a reader splits on LF, CRLF and a lone CR, and drops lines with only control characters.
    """
    line_break_pattern = literal(r"\r\n|[\r\n]")
    control_only_pattern = literal(r"\A(?! *\z)[\x00- ]+\z")
    return records_df.selectExpr(
        f"regexp_count(record, {line_break_pattern}) + 1 AS lines",
        f"record RLIKE {control_only_pattern} AS invisible",
    ).selectExpr(
        "count(1) AS record_count",
        "count_if(lines > 1) AS multiline_count",
        "max(lines) AS max_lines",
        "count_if(invisible) AS control_only_count",
    )
