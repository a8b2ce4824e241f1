"""Safely quote identifiers and escape literals for Spark SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


def quote(name: object) -> str:
    """Quote ``name`` as a SQL identifier. Pivot labels such as ``10`` are valid names."""
    return "`" + str(name).replace("`", "``") + "`"


def quote_identifiers(names: Iterable[object]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quote(name) for name in names]


def format_column_list(names: Iterable[object]) -> str:
    """Return the names as a comma-separated list of quoted identifiers."""
    return ", ".join(quote_identifiers(names))


def format_ddl(schema: Mapping[str, str]) -> str:
    """Format a mapping of column names to data types as a DDL schema string."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in schema.items())


def literal(value: object) -> str:
    """Format a Python scalar as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"CAST('{value}' AS DOUBLE)"
        case Decimal():
            return f"{value:f}BD"
        case dt.datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case dt.date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Spark expands ${setting} even inside quotes, so the dollar sign is escaped too.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL literal")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame, such as job results, from SQL literals without Python workers."""
    tuples = [f"({', '.join(map(literal, row))})" for row in rows]
    values = ", ".join(tuples) or f"({', '.join(['NULL'] * len(schema))}) WHERE false"
    select_list = ", ".join(
        f"CAST(col{position} AS {data_type}) AS {quote(name)}"
        for position, (name, data_type) in enumerate(schema.items(), start=1)
    )
    return spark.sql(f"SELECT {select_list} FROM VALUES {values}")
