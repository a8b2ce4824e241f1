"""Managed Parquet tables in the Spark catalog.

Spark's overwrite mode deletes a table before computing the new rows. This module instead writes
to a staging table, which is registered in the catalog only once complete, and then swaps it in.
A failed write leaves the old table intact. If a swap is interrupted, the next writer finds the
staging table and completes the swap. Each table must have only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymart.filesystem import Location
from tallymart.functions.quoting import format_ddl, format_column_list, literal, quote
from tallymart.operators.keys import validate_primary_key
from tallymart.session import clone_session
from tallymart.sinks.statements import run_statements
from tallymart.workspace import get_shared_folder, unique_name

log = logging.getLogger(__name__)

# Suffixes appended to a table's name to name its staging tables.
_STAGED_SUFFIX = "__staged"
_STAGED_FULL_SUFFIX = f"{_STAGED_SUFFIX}_whole"
_STAGED_FULL_PARTITIONED_SUFFIX = f"{_STAGED_FULL_SUFFIX}_divided"
_STAGED_PARTITIONS_SUFFIX = f"{_STAGED_SUFFIX}_parts"
_STAGED_MOVED_SUFFIX = f"{_STAGED_SUFFIX}_moved"

# Appended to a view's name to form the name prefix of its backing tables.
BACKING_TABLE_MARKER = "__behind_"


@dataclass(frozen=True)
class Catalog:
    """A factory for namespaces in the Spark catalog.

    Attributes:
        spark: The session whose catalog holds the namespaces.
        root: The directory in which each new namespace gets a subdirectory. Defaults to the
            catalog's warehouse directory.
        prefix: Prepended to every namespace name to isolate environments.
    """

    spark: SparkSession
    root: str | None = None
    prefix: str = ""

    @classmethod
    def private(cls, spark: SparkSession) -> Catalog:
        """Return a catalog in the shared directory, with namespaces isolated from other runs."""
        return cls(
            spark, f"{get_shared_folder(spark)}/tallymart", unique_name("run") + "_"
        )

    def namespace(self, name: str) -> Namespace:
        """Return a namespace, creating it if it does not exist."""
        namespace = Namespace(self.spark, self.prefix + name, self.root)
        namespace.create()
        return namespace


def collect_partition_values(df: DataFrame, column: str) -> set[object]:
    """Collect the distinct values of a partition column to the driver.

    The result is no larger than the partition list that the catalog already holds.
    """
    return {value for (value,) in df.selectExpr(quote(column)).distinct().collect()}


@dataclass(frozen=True)
class Namespace:
    """A schema in the Spark catalog. Methods take unqualified table names."""

    spark: SparkSession
    name: str
    root: str | None = None

    def create(self) -> None:
        """Create the namespace if it does not exist.

        It gets a new directory under ``root``, so dropping it cannot delete unrelated files.
        """
        location_clause = (
            f"LOCATION {literal(f'{self.root}/{unique_name(self.name)}')}"
            if self.root
            else ""
        )
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote(self.name)} {location_clause}"
        )

    def drop(self) -> None:
        """Drop the namespace and all its tables."""
        self.spark.sql(f"DROP SCHEMA IF EXISTS {quote(self.name)} CASCADE")

    def reset(self) -> None:
        """Drop and recreate the namespace."""
        self.drop()
        self.create()

    def qualified(self, table: str) -> str:
        """Return a table's quoted, schema-qualified name for use in SQL."""
        return f"{quote(self.name)}.{quote(table)}"

    def table_names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the non-temporary tables matching ``pattern``."""
        rows = self.spark.sql(
            f"SHOW TABLES IN {quote(self.name)} LIKE {literal(pattern)}"
        ).collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def has(self, table: str) -> bool:
        """Return whether a table exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.spark.table(self.qualified(table))

    def refresh(self, table: str) -> None:
        """Invalidate a table's cached file listing after another session (e.g. a stream) writes."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def create_table(
        self, table: str, columns: Mapping[str, str], partition_by: str | None = None
    ) -> None:
        """Create an empty table with the given column types if it does not exist."""
        partition_clause = (
            f"PARTITIONED BY ({quote(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({format_ddl(columns)}) "
            f"USING parquet {partition_clause}"
        )

    def create_view(
        self, view: str, query: str, comments: Mapping[str | None, str | None]
    ) -> None:
        """Create a view. ``comments`` must list every column, as returned by ``descriptions``."""
        clauses = {
            name: f"COMMENT {literal(text)}" if text else ""
            for name, text in comments.items()
        }
        view_comment = clauses.pop(None, "")
        columns = ", ".join(
            f"{quote(name)} {comment}" for name, comment in clauses.items()
        )
        self.spark.sql(
            f"CREATE VIEW {self.qualified(view)} ({columns}) {view_comment} AS {query}"
        )

    def drop_table(self, table: str) -> None:
        """Drop a table or view if it exists.

        A view's backing tables, identified by ``BACKING_TABLE_MARKER``, are dropped with it.
        """
        try:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        except AnalysisException as error:
            if error.getCondition() != "WRONG_COMMAND_FOR_OBJECT_TYPE":
                raise
            # Drop the view last so that an interrupted run cannot orphan its backing tables.
            self.spark.sql(
                f"ALTER VIEW {self.qualified(table)} AS SELECT true AS dropped"
            )
            for backing_table in self.table_names(f"{table}{BACKING_TABLE_MARKER}*"):
                self.drop_table(backing_table)
            self.spark.sql(f"DROP VIEW {self.qualified(table)}")

    def rename(self, table: str, new_name: str) -> None:
        """Rename a table. ``new_name`` must not already be in use.

        An orphaned directory at the target path, e.g. from a killed writer, would block the
        rename. It is moved to a backup path for manual inspection.
        """
        schema_dir = Location(
            self.spark, self.spark.catalog.getDatabase(self.name).locationUri
        )
        if (schema_dir / new_name.lower()).exists() and not self.has(new_name):
            backup_dir = schema_dir / unique_name(f"{new_name}__leftover")
            log.warning(
                "%s has files but is no table; they are now in %s",
                new_name,
                backup_dir.path,
            )
            (schema_dir / new_name.lower()).move_to(backup_dir)
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {self.qualified(new_name)}"
        )

    def execute(self, statements: Sequence[str]) -> None:
        """Run SQL statements in order, replacing ``{namespace}`` with this namespace's name."""
        rendered = [
            statement.replace("{namespace}", quote(self.name))
            for statement in statements
        ]
        run_statements(self.spark, rendered)

    def truncate(self, table: str) -> None:
        """Delete all rows from a table, keeping its definition."""
        self.spark.sql(f"TRUNCATE TABLE {self.qualified(table)}")

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name. Columns missing from ``df`` are set to null."""
        self._by_name(table, df).write.insertInto(self.qualified(table))

    def append_row(self, table: str, row: Mapping[str, object]) -> None:
        """Insert one row of literal values. Omitted columns are set to null."""
        values = ", ".join(map(literal, row.values()))
        self.spark.sql(
            f"INSERT INTO {self.qualified(table)} ({format_column_list(row)}) VALUES ({values})"
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace ``table`` from ``df``, discarding any previous data and definition.

        ``df`` may read from the table being replaced.
        """
        self.recover(table)
        self.swap_in(table, df, partition_by)

    def swap_in(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write ``df`` to a staging table and swap it in, so partial writes are never published.

        Any interrupted swap of this table must first be completed with ``recover``.
        """
        staging_table = unique_name(
            table
            + (_STAGED_FULL_PARTITIONED_SUFFIX if partition_by else _STAGED_FULL_SUFFIX)
        )
        self._write(staging_table, df, partition_by)
        self._exchange(staging_table, table)
        if partition_by:
            self.recover(table)

    def rewrite(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite an existing table's rows, preserving its schema and comments."""
        description = self.spark.catalog.getTable(self.qualified(table)).description
        self.swap_in(table, df.to(self.read(table).schema), partition_by)
        if description:
            self.describe(table, {None: description})

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Collection[object]
    ) -> None:
        """Overwrite the partitions where ``column`` is in ``values``, leaving the rest unchanged."""
        self.recover(table)
        staging_table = unique_name(table + _STAGED_PARTITIONS_SUFFIX)
        self._write(staging_table, self._by_name(table, df))
        staged_values = collect_partition_values(self.read(staging_table), column)
        self.recover(table)
        for value in set(values) - staged_values:
            partition_spec = f"PARTITION ({quote(column)} = {literal(value)})"
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {partition_spec}"
            )

    def partition_count(self, table: str) -> int:
        """Return the number of partitions registered in the catalog for a table."""
        return len(self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect())

    def write_partition(
        self, table: str, df: DataFrame, column: str, value: object
    ) -> None:
        """Overwrite one partition. A new partition is registered only once fully written."""
        target = (
            f"{self.qualified(table)} PARTITION ({quote(column)} = {literal(value)})"
        )
        session = df.sparkSession
        view = unique_name("partition")
        self._by_name(table, df).drop(column).hint("rebalance").createTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE {target} TABLE {view}")
        finally:
            session.catalog.dropTempView(view)
        self.refresh(table)

    def reload(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
    ) -> None:
        """Overwrite a table's rows while preserving its definition, or create it if missing.

        ``key`` is first validated as a primary key. Rows are sorted by ``lookup_by`` so that
        Parquet statistics enable data skipping on those columns.
        """
        if key:
            validate_primary_key(df, key)
        if lookup_by:
            df = df.orderBy(*map(quote, lookup_by))
        if self.recover(table):
            self.rewrite(table, self._by_name(table, df))
        else:
            self.swap_in(table, df)

    def recover(self, table: str) -> bool:
        """Publish any fully staged data for a table and return whether the table exists."""
        matching_tables = self.table_names(f"{table}|{table}{_STAGED_SUFFIX}_*")
        for name in matching_tables:
            if _STAGED_FULL_SUFFIX in name:
                self._exchange(name, table)
            elif _STAGED_PARTITIONS_SUFFIX in name:
                self._copy_partitions(name, table)
                self.drop_table(name)
        if matching_tables and self.has(table + _STAGED_MOVED_SUFFIX):
            self.spark.sql(f"REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")
            self.drop_table(table + _STAGED_MOVED_SUFFIX)
        return bool(matching_tables)

    def describe(self, table: str, comments: Mapping[str | None, str | None]) -> None:
        """Set comments by column name, or ``None`` for the table. Empty values clear comments."""
        for column, text in comments.items():
            if column is None:
                statement = f"COMMENT ON TABLE {self.qualified(table)} IS"
            else:
                statement = (
                    f"ALTER TABLE {self.qualified(table)} ALTER {quote(column)} COMMENT"
                )
            self.spark.sql(f"{statement} {literal(text or '')}")

    def descriptions(self, table: str) -> dict[str | None, str | None]:
        """Return the table comment, keyed by ``None``, and all column comments in schema order."""
        comments = {
            None: self.spark.catalog.getTable(self.qualified(table)).description
        }
        comments |= {
            field.name: field.metadata.get("comment")
            for field in self.read(table).schema
        }
        return {column: text or None for column, text in comments.items()}

    def analyze(self, table: str) -> None:
        """Compute table and column statistics for the optimizer."""
        self.spark.sql(
            f"ANALYZE TABLE {self.qualified(table)} COMPUTE STATISTICS FOR ALL COLUMNS"
        )

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        log.info("Writing %s.%s", self.name, table)
        df.write.saveAsTable(self.qualified(table), "parquet", partitionBy=partition_by)

    def _exchange(self, staging_table: str, table: str) -> None:
        # Some catalogs leave a renamed table's partitions pointing at the old location. An empty
        # marker table records that they need repair, in case the run is interrupted before then.
        if _STAGED_FULL_PARTITIONED_SUFFIX in staging_table:
            self.create_table(table + _STAGED_MOVED_SUFFIX, {"marker": "int"})
        self.drop_table(table)
        self.rename(staging_table, table)

    def _copy_partitions(self, staging_table: str, table: str) -> None:
        session = clone_session(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
        session.table(self.qualified(staging_table)).write.insertInto(
            self.qualified(table), True
        )
        self.refresh(table)

    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        target_columns = self.read(table).columns
        source_columns = df.columns
        if unknown_columns := [
            name for name in source_columns if name not in target_columns
        ]:
            raise ValueError(f"{self.name}.{table} has no column {unknown_columns}")
        return df.selectExpr(
            *[
                quote(name) if name in source_columns else f"NULL AS {quote(name)}"
                for name in target_columns
            ]
        )
