"""Read CSV files with deterministic handling of malformed records.

Blank records and records with too many fields are skipped, short ones are padded with nulls, and
null tokens and unparseable numbers become null. Spark's ``DROPMALFORMED`` mode is no substitute:
it drops short records as well, and which rows it drops depends on the columns selected later.

Spark's reader only finds record boundaries. The raw text is then split by the same expressions
whether it comes from a file of any size, a stream or a table. A record with invalid quoting fails
the read, because subsequent records may have been parsed as part of it.

With ``multiline``, quoted fields may contain line breaks, records end in LF or CRLF, and each file
is read by one task. Without it, every line is a record, a lone CR also ends a record, and files
are splittable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymart.functions.quoting import format_ddl, literal, quote, quote_identifiers
from tallymart.functions.records import (
    field_count,
    unquote_field,
    is_single_record,
    split_raw_fields,
)
from tallymart.functions.text import (
    INFERABLE_TYPES,
    is_boolean,
    infer_type_index,
    parse_field,
)
from tallymart.operators.checks import nulled_values
from tallymart.session import clone_session
from tallymart.sources.positions import POSITION, file_position

# A quote is escaped by doubling it, and no other character is special.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

HAS_EXTRA_FIELDS = "_over_long"

# Spark preallocates this many fields per task, and fails the read if a record has more.
MAX_FIELDS = 1 << 20

_FILE_OPTIONS = {
    **QUOTE_OPTIONS,
    "header": True,
    "maxColumns": MAX_FIELDS,
    "columnPruning": False,
}
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class HeaderError(ValueError):
    """Raised when a source's header is missing or lacks declared columns."""


def read_header(spark: SparkSession, path: str, multiline: bool = True) -> list[str]:
    """Return the column names in a source's header. Unnamed columns become ``_c<index>``."""
    column_names = _configure_header_reader(spark.read, multiline).csv(path).columns
    if any("\r" in name for name in column_names):
        raise HeaderError(
            f"The lines of {path} end in a lone CR; declare it multiline: false"
        )
    return column_names


def read_fields(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    multiline: bool = True,
    loose_quotes: bool = False,
) -> DataFrame:
    """Read non-blank records as string columns, adding ``POSITION`` and ``HAS_EXTRA_FIELDS``.

    The read fails if a file's header does not match ``column_names``. Positions sort by file name,
    then by record order within the file. See ``is_single_record`` for ``loose_quotes``.
    """
    scan_df = _scan_csv(spark.read, path, len(column_names), multiline)
    if len(scan_df.inputFiles()) > 1:
        _check_headers(spark, path, column_names, multiline)
    positioned_df = scan_df.withColumn(POSITION, file_position(scan_df))
    return split_fields(
        _extract_records(positioned_df, len(column_names), loose_quotes), column_names
    )


def split_fields(records_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split the ``record`` column into fields as in ``read_fields``, preserving other columns."""
    passthrough_columns = [name for name in records_df.columns if name != "record"]
    field_exprs = [
        unquote_field(f"get(_fields, {i})").alias(name)
        for i, name in enumerate(column_names)
    ]
    return (
        records_df.filter("trim(record) <> ''")
        .withColumn("_fields", split_raw_fields("record"))
        .withColumn(HAS_EXTRA_FIELDS, field_count("record") > len(column_names))
        .select(*field_exprs, *quote_identifiers(passthrough_columns), HAS_EXTRA_FIELDS)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    multiline: bool = True,
    loose_quotes: bool = False,
    infer_flags: bool = False,
) -> DataFrame:
    """Read a source's accepted records as typed columns, with their ``POSITION``.

    ``schema`` maps column names to types, and the header must contain those names in any order.
    Other columns are preserved, and ``infer_types`` infers their types in an extra pass.
    """
    column_names, column_types = read_header(spark, path, multiline), dict(schema or {})
    if not column_names:
        raise HeaderError(f"{path} has no header")
    if missing_columns := [name for name in column_types if name not in column_names]:
        raise HeaderError(f"The header of {path} lacks {missing_columns}")
    fields_df = drop_overlong_records(
        read_fields(spark, path, column_names, multiline, loose_quotes)
    )
    if len(column_types) < len(column_names):
        inferred_types = infer_types(
            fields_df.drop(*column_types), infer_flags
        ).collect()
        column_types |= {row.column_name: row.inferred_type for row in inferred_types}
    return cast_fields(fields_df, column_types)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    options: Mapping[str, str] | None = None,
    multiline: bool = True,
    check_headers: bool = True,
) -> DataFrame:
    """Return a stream of accepted, typed records from the files that arrive under ``path``.

    There may be no files yet, so ``schema`` must list every header column in order. With
    ``check_headers``, a second scan that yields no rows fails the stream on a header mismatch.
    """
    column_names = list(schema)
    options = options or {}
    scan_df = _scan_csv(
        spark.readStream.options(**options), path, len(column_names), multiline
    )
    fields_df = drop_overlong_records(
        split_fields(_extract_records(scan_df, len(column_names)), column_names)
    )
    if check_headers:
        header_check_df = _scan_with_header_check(
            spark.readStream.options(**options), path, column_names, multiline
        )
        fields_df = fields_df.union(
            header_check_df.filter(f"length({quote(column_names[0])}) < 0")
        )
    return cast_fields(fields_df, schema)


def cast_fields(fields_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``schema``. Null tokens and unparseable values become null."""
    return fields_df.withColumns(
        {name: parse_field(name, dtype) for name, dtype in schema.items()}
    )


def drop_overlong_records(fields_df: DataFrame) -> DataFrame:
    """Drop records with too many fields from the result of ``read_fields``."""
    return fields_df.filter(f"NOT {HAS_EXTRA_FIELDS}").drop(HAS_EXTRA_FIELDS)


def infer_types(fields_df: DataFrame, infer_flags: bool = False) -> DataFrame:
    """Return each string column's narrowest compatible type and its present and missing counts.

    Missing values do not widen a type. A column with no values defaults to double. With
    ``infer_flags``, a column of only ``true`` and ``false`` (case-insensitive) is boolean.
    """
    column_names = [name for name in fields_df.columns if name != POSITION]
    type_literals = ", ".join(map(literal, INFERABLE_TYPES))
    default_type_index = INFERABLE_TYPES.index("double")
    summary_structs = ", ".join(
        f"""struct({literal(name)} AS column_name, {i + 1} AS column_no,
                   count(type_{i}) AS present_count,
                   count(1) - count(type_{i}) AS missing_count,
                   if(every(flag_{i}), 'boolean',
                      elt(coalesce(max(type_{i}), {default_type_index}) + 1, {type_literals})) AS inferred_type)"""
        for i, name in enumerate(column_names)
    )
    type_indices = [
        infer_type_index(name).alias(f"type_{i}") for i, name in enumerate(column_names)
    ]
    boolean_checks = [
        (is_boolean(name) & F.lit(infer_flags)).alias(f"flag_{i}")
        for i, name in enumerate(column_names)
    ]
    summary_df = fields_df.select(*type_indices, *boolean_checks).selectExpr(
        f"array({summary_structs}) AS columns"
    )
    return summary_df.selectExpr("inline(columns)")


def find_unparseable_values(
    fields_df: DataFrame, schema: Mapping[str, str], position_column: str
) -> DataFrame:
    """Return values that cannot be parsed as their column's type, excluding null tokens."""
    strings_df = fields_df.withColumns(
        {name: parse_field(name, "string") for name in schema}
    )
    parse_exprs = {
        name: parse_field(name, dtype)
        for name, dtype in schema.items()
        if dtype != "string"
    }
    return nulled_values(strings_df, parse_exprs, position_column)


_Reader = DataFrameReader | DataStreamReader


def _scan_csv(reader: _Reader, path: str, width: int, multiline: bool) -> DataFrame:
    """Scan with one extra field, since Spark exposes raw text only for corrupt records."""
    schema = format_ddl(dict.fromkeys([*_scan_field_names(width), "record"], "string"))
    reader = reader.options(
        **_FILE_OPTIONS, **(_MULTILINE_OPTIONS if multiline else {})
    )
    return reader.schema(schema).csv(
        path, mode="PERMISSIVE", columnNameOfCorruptRecord="record"
    )


def _extract_records(
    scan_df: DataFrame, width: int, loose_quotes: bool = False
) -> DataFrame:
    """Extract and validate the raw text of each record.

    A record that matches the scan schema has no raw text, so it gets a placeholder with the same
    number of fields.
    """
    scan_columns = _scan_field_names(width)
    # Spark rejects a scan that references only the corrupt record column.
    placeholder_sql = f"string({scan_columns[0]} IS NULL) || repeat(',', {width})"
    records_df = scan_df.withColumn(
        "record", F.expr(f"coalesce(record, {placeholder_sql})")
    ).drop(*scan_columns)
    error_message_sql = "'A CSV record has an unclosed quote or a stray line end: ' || left(record, 200)"
    assertion = F.assert_true(
        is_single_record("record", loose_quotes), F.expr(error_message_sql)
    )
    return records_df.filter(assertion.isNull())


def _scan_field_names(width: int) -> list[str]:
    return [f"_field_{i}" for i in range(width + 1)]


def _configure_header_reader(reader: _Reader, multiline: bool) -> _Reader:
    options = {**_FILE_OPTIONS, **(_MULTILINE_OPTIONS if multiline else {})}
    return reader.options(**options, ignoreTrailingWhiteSpace=True)


def _scan_with_header_check(
    reader: _Reader, path: str, column_names: Sequence[str], multiline: bool
) -> DataFrame:
    """Return a scan that fails on a header mismatch, provided all columns are named."""
    has_unnamed_columns = any(name == f"_c{i}" for i, name in enumerate(column_names))
    schema = format_ddl(dict.fromkeys(column_names, "string"))
    return (
        _configure_header_reader(reader, multiline)
        .schema(schema)
        .csv(path, enforceSchema=has_unnamed_columns)
    )


def _check_headers(
    spark: SparkSession, path: str, column_names: Sequence[str], multiline: bool
) -> None:
    """Validate headers using one task per file, each reading only the first record."""
    session = clone_session(spark, _ONE_FILE_PER_TASK)
    _scan_with_header_check(session.read, path, column_names, multiline).limit(
        1
    ).count()
