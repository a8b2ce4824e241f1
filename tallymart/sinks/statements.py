"""Run a script of SQL statements against stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tallymart.workspace import unique_name


class StatementError(RuntimeError):
    """Raised when a statement fails. ``step`` is its 1-based index."""

    def __init__(self, step: int, statement: str) -> None:
        super().__init__(f"Statement {step} failed: {' '.join(statement.split())}")
        self.step = step
        self.statement = statement


def run_statements(
    spark: SparkSession,
    statements: Iterable[str],
    tables: Mapping[str, str | DataFrame] | None = None,
) -> None:
    """Run the statements in order, stopping at the first error without rolling back.

    ``tables`` maps each ``{name}`` placeholder in a statement to a table name or DataFrame.
    """
    with ExitStack() as stack:
        table_names = dict(tables or {})
        for name, table in table_names.items():
            if isinstance(table, DataFrame):
                table_names[name] = unique_name(name)
                table.createTempView(table_names[name])
                stack.callback(spark.catalog.dropTempView, table_names[name])

        for step, statement in enumerate(statements, start=1):
            try:
                _execute_statement(
                    spark,
                    statement.format_map(table_names) if table_names else statement,
                )
            except Exception as error:
                raise StatementError(step, statement) from error


def _execute_statement(spark: SparkSession, statement: str) -> None:
    """Execute a statement, forcing evaluation of lazy queries so that failing checks raise."""
    result_df = spark.sql(statement)
    if result_df.columns:
        result_df.write.save(format="noop", mode="overwrite")
