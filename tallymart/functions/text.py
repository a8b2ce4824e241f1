"""Parse raw strings: missing-value tokens, numbers, booleans, lookups and name normalization."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, quote

# Missing-value tokens that spreadsheets and data tools write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Inferable types from narrowest to widest: each accepts any string that an earlier one does.
INFERABLE_TYPES = ("bigint", "double", "string")

# Spark's casts also accept "1d", "Infinity" and tabs, so validate numbers by regex before casting.
_INTEGER_PATTERN = literal(r"^ *[+-]?[0-9]+ *\z")
_DECIMAL_PATTERN = literal(
    r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *\z"
)
_BOOLEAN_PATTERN = literal(r"(?i)^(?:true|false)\z")
_MISSING_TOKENS_SQL = ", ".join(map(literal, MISSING_TOKENS))


def parse_field(column: str, data_type: str) -> Column:
    """Cast a CSV field to ``data_type``; missing-value tokens and invalid values become null."""
    field = quote(column)
    if data_type.lower() in ("bigint", "int"):
        is_valid = f"{field} RLIKE {_INTEGER_PATTERN}"
    elif data_type.lower() in ("double", "float"):
        is_valid = f"{field} RLIKE {_DECIMAL_PATTERN}"
    else:
        is_valid = f"{field} NOT IN ({_MISSING_TOKENS_SQL})"
    return F.expr(f"CASE WHEN {is_valid} THEN try_cast({field} AS {data_type}) END")


def infer_type_index(column: str) -> Column:
    """Return the ``INFERABLE_TYPES`` index of a field's narrowest type, or null if it is missing."""
    field = quote(column)
    return F.expr(f"""
        CASE WHEN {field} IS NULL OR {field} IN ({_MISSING_TOKENS_SQL}) THEN NULL
             WHEN {field} RLIKE {_INTEGER_PATTERN} AND try_cast({field} AS BIGINT) IS NOT NULL THEN 0
             WHEN {field} RLIKE {_DECIMAL_PATTERN} THEN 1
             ELSE 2 END""")


def is_boolean(column: str) -> Column:
    """Check whether a field is ``true`` or ``false`` (case-insensitive); null if it is missing."""
    field = quote(column)
    return F.expr(
        f"if({field} IN ({_MISSING_TOKENS_SQL}), NULL, {field} RLIKE {_BOOLEAN_PATTERN})"
    )


def looked_up(column: str, lookup: Mapping[object, object]) -> Column:
    """Map a column's values through ``lookup`` by exact match; unmapped values become null."""
    if not lookup:
        raise ValueError(f"The lookup for {column} is empty")
    cases = " ".join(
        f"WHEN {quote(column)} <=> {literal(old)} THEN {literal(new)}"
        for old, new in lookup.items()
    )
    return F.expr(f"CASE {cases} END")


def normalize_name(column: str) -> Column:
    """Lowercase a name and collapse and trim its whitespace; empty results become null."""
    whitespace_pattern = literal(r"[ \t\r\n]+")
    return F.expr(
        f"nullif(trim(regexp_replace(lower({quote(column)}), {whitespace_pattern}, ' ')), '')"
    )
