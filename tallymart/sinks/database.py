"""Tables in a relational database, written by the executors over JDBC.

A task commits its rows before Spark marks it successful, so a task retried after executor loss
can insert duplicates. Rows are therefore loaded into a staging table, which replaces the target
table in a single transaction once its row count is verified.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallymart.functions.quoting import quote
from tallymart.sinks.dialects import Comments, dialect_of, identifier, identifiers
from tallymart.sinks.statements import StatementError
from tallymart.workspace import materialized, unique_name

log = logging.getLogger(__name__)

URL_SETTING = "spark.tallymart.jdbc.url"
CONNECTIONS_SETTING = "spark.tallymart.jdbc.connections"
PROPERTY_SETTINGS_PREFIX = "spark.tallymart.jdbc.properties."

_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "10000"
_INTERNAL_TABLE_MARKER = "__"
_DEFAULT_CONNECTIONS = "8"

# JDBC's hybrid calendar skips these dates and would store them as the first day after the gap.
_GREGORIAN_CUTOVER_GAP = ("1582-10-05", "1582-10-14")


class Database:
    """A database identified by a JDBC URL and connection properties.

    Args:
        max_connections: The maximum number of tasks that read or write a table concurrently.
            Defaults to ``spark.tallymart.jdbc.connections``, or 8 if that is unset.
        prefix: Prepended to every schema name to isolate environments.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int | None = None,
        prefix: str = "",
    ) -> None:
        self.spark = spark
        self.url = url
        self.dialect = dialect_of(url)
        self.properties = {"driver": self.dialect.jdbc_class, **(properties or {})}
        configured_connections = int(
            spark.conf.get(CONNECTIONS_SETTING, _DEFAULT_CONNECTIONS)
        )
        self.connections = max_connections or configured_connections
        self.prefix = prefix
        self.definitions = threading.RLock()

    @classmethod
    def from_settings(cls, spark: SparkSession, prefix: str = "") -> Database:
        """Return the database configured by the session's ``spark.tallymart.jdbc.*`` settings."""
        properties = {
            name.removeprefix(PROPERTY_SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(PROPERTY_SETTINGS_PREFIX)
        }
        return cls(spark, spark.conf.get(URL_SETTING), properties, prefix=prefix)

    @classmethod
    def private(cls, spark: SparkSession) -> Database:
        """Return a database whose schemas are isolated from other runs.

        Uses the session's configured database, falling back to embedded Derby. Derby runs in this
        process's memory, so tasks can only reach it in local mode.
        """
        prefix = unique_name("run") + "_"
        if spark.conf.get(URL_SETTING, None):
            return cls.from_settings(spark, prefix)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, "jdbc:derby:memory:tallymart;create=true", prefix=prefix)

    def namespace(self, name: str) -> DatabaseSchema:
        """Return a schema, creating it if it does not exist."""
        name = self.prefix + name
        with self.definitions:
            with self.connect() as connection:
                schemas = _fetch_rows(
                    connection.getMetaData().getSchemas(None, name), "TABLE_SCHEM"
                )
            if (name,) not in schemas:
                self.execute([f"CREATE SCHEMA {identifier(name)}"])
        return DatabaseSchema(self, name)

    def execute(self, statements: Iterable[str]) -> None:
        """Run statements in order in a single transaction.

        Raises ``StatementError`` identifying the statement that failed.
        """
        with self.definitions, self.connect() as connection:
            with closing(connection.createStatement()) as jdbc_statement:
                for step, statement in enumerate(statements, start=1):
                    try:
                        jdbc_statement.execute(statement)
                    except Py4JJavaError as error:
                        raise StatementError(step, statement) from error

    @contextmanager
    def connect(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection for statements that Spark has no API for.

        Commits when the block succeeds and rolls back if it raises.
        """
        jvm = self.spark._jvm
        registry = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
        )
        registry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


class DatabaseSchema:
    """A schema in a database. Methods take unqualified table names."""

    def __init__(self, database: Database, name: str) -> None:
        self.database = database
        self.name = name

    def reset(self) -> None:
        """Drop and recreate the schema."""
        self.database.execute(
            self.database.dialect.empty_schema(self.name, self._all_tables())
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        return sorted(
            name
            for name in self._all_tables()
            if not name.startswith(_INTERNAL_TABLE_MARKER)
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, in parallel by range of its first integer column where possible."""
        database = self.database
        source = identifier(self.name, table)
        properties = {"fetchsize": _JDBC_BATCH_SIZE, **database.properties}
        unpartitioned_df = database.spark.read.jdbc(
            database.url, source, properties=properties
        )
        key = _find_partition_column(unpartitioned_df)
        if not key or not (bounds := self._cut_points(table, key)):
            return unpartitioned_df
        predicates = [
            f"{key} IS NULL OR {key} <= {bounds[0]}",
            *(f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)),
            f"{key} > {bounds[-1]}",
        ]
        reader = database.spark.read
        return reader.jdbc(
            database.url, source, predicates=predicates, properties=properties
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or replace ``table`` from ``df``, discarding any previous data and definition.

        The first integer column is indexed so that ``read`` avoids a full scan per partition.
        """
        statements = [
            self.database.dialect.rename(self.name, self._stage(table, df), table)
        ]
        if key := _find_partition_column(df):
            index = identifier(unique_name("ranges"))
            target = identifier(self.name, table)
            statements.append(f"CREATE INDEX {index} ON {target} ({key})")
        self.database.execute([*self._drop_if_present(table), *statements])

    def execute(self, statements: Sequence[str]) -> None:
        """Run SQL statements in one transaction, replacing ``{namespace}`` with the schema name."""
        name = identifier(self.name)
        self.database.execute(
            statement.replace("{namespace}", name) for statement in statements
        )

    def reload(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
    ) -> None:
        """Truncate and reload a table, preserving its definition, dependent views and grants.

        A missing table is created with ``key`` as its primary key and an index on ``lookup_by``.
        """
        staging_table = self._stage(table, df)
        source = identifier(self.name, staging_table)
        target = identifier(self.name, table)
        if table in self._all_tables():
            columns = identifiers(df.columns)
            statements = [
                f"TRUNCATE TABLE {target}",
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}",
                f"DROP TABLE {source}",
            ]
        else:
            statements = [self.database.dialect.rename(self.name, staging_table, table)]
            for column in key:
                statements.append(
                    f"ALTER TABLE {target} ALTER {identifier(column)} SET NOT NULL"
                )
            if key:
                statements.append(
                    f"ALTER TABLE {target} ADD PRIMARY KEY ({identifiers(key)})"
                )
            if lookup_by:
                index = identifier(f"{table}_lookup")
                statements.append(
                    f"CREATE INDEX {index} ON {target} ({identifiers(lookup_by)})"
                )
        self.database.execute(statements)

    def describe(self, table: str, comments: Comments) -> None:
        """Set comments by column name, or ``None`` for the table. Empty values clear comments."""
        database = self.database
        with database.definitions:
            database.execute(
                database.dialect.describe(
                    self.name, table, comments, self._all_tables()
                )
            )

    def analyze(self, table: str) -> None:
        """Compute table statistics for the database's query planner."""
        self.database.execute([self.database.dialect.analyze(self.name, table)])

    def _stage(self, table: str, df: DataFrame) -> str:
        """Load ``df`` into a staging table, retrying on a row count mismatch, and return its name.

        The data is materialized once using the whole cluster; only the JDBC write is limited by
        the number of connections.
        """
        staging_table = f"{_INTERNAL_TABLE_MARKER}staged_{table}"
        with materialized(df) as materialized_df:
            expected_count = _validate_and_count_rows(table, materialized_df)
            for _ in range(_MAX_LOAD_ATTEMPTS):
                self.database.execute(self._drop_if_present(staging_table))
                self._insert(staging_table, materialized_df)
                if (loaded_count := self._count(staging_table)) == expected_count:
                    return staging_table
                log.warning(
                    "%s got %d rows instead of %d; loading again",
                    table,
                    loaded_count,
                    expected_count,
                )
        raise RuntimeError(
            f"{table} still had a wrong row count after {_MAX_LOAD_ATTEMPTS} loads"
        )

    def _insert(self, table: str, df: DataFrame) -> None:
        database = self.database
        writer = df.write.options(
            numPartitions=database.connections, batchsize=_JDBC_BATCH_SIZE
        )
        writer.jdbc(
            database.url, identifier(self.name, table), "append", database.properties
        )

    def _count(self, table: str) -> int:
        return self._numbers(
            f'SELECT COUNT(*) AS "n" FROM {identifier(self.name, table)}'
        )[0]

    def _cut_points(self, table: str, key: str) -> list[int]:
        """Return boundaries for one equal-sized partition per connection, even with sparse keys."""
        partition_size = self._count(table) // self.database.connections + 1
        keys_sql = f'SELECT {key} AS "n" FROM {identifier(self.name, table)} WHERE {key} IS NOT NULL'
        ranked_sql = f'SELECT "n", ROW_NUMBER() OVER () AS "rank" FROM ({keys_sql} ORDER BY 1) AS "keys"'
        bounds_sql = f'SELECT "n" FROM ({ranked_sql}) AS "ranked" WHERE MOD("rank", {partition_size}) = 0'
        return sorted(set(self._numbers(bounds_sql)))

    def _numbers(self, query: str) -> list[int]:
        with self.database.connect() as connection:
            with closing(connection.createStatement()) as jdbc_statement:
                return [
                    int(value)
                    for (value,) in _fetch_rows(jdbc_statement.executeQuery(query), "n")
                ]

    def _drop_if_present(self, table: str) -> list[str]:
        return (
            [f"DROP TABLE {identifier(self.name, table)}"]
            if table in self._all_tables()
            else []
        )

    def _all_tables(self) -> list[str]:
        with self.database.definitions, self.database.connect() as connection:
            result_set = connection.getMetaData().getTables(None, self.name, "%", None)
            return [
                name
                for schema, name, table_type in _fetch_rows(
                    result_set, "TABLE_SCHEM", "TABLE_NAME", "TABLE_TYPE"
                )
                if schema == self.name and table_type == "TABLE"
            ]


def _find_partition_column(df: DataFrame) -> str | None:
    integer_columns = (
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    )
    return next(map(identifier, integer_columns), None)


def _validate_and_count_rows(table: str, df: DataFrame) -> int:
    """Return the row count, raising ``ValueError`` if any date is in the Gregorian cutover gap."""
    date_columns = [
        name for name, dtype in df.dtypes if dtype.startswith(("date", "timestamp"))
    ]
    gap_count_exprs = [
        F.count_if(F.to_date(quote(name)).between(*_GREGORIAN_CUTOVER_GAP))
        for name in date_columns
    ]
    row_count, *gap_counts = df.agg(F.count("*"), *gap_count_exprs).first()
    if invalid_columns := [
        f"{table}.{name}" for name, count in zip(date_columns, gap_counts) if count
    ]:
        raise ValueError(
            f"JDBC cannot store the days {' to '.join(_GREGORIAN_CUTOVER_GAP)} in {invalid_columns}"
        )
    return row_count


def _fetch_rows(result_set: JavaObject, *columns: str) -> list[tuple[str, ...]]:
    """Fetch the given columns of a small JDBC result set as strings."""
    rows = []
    with closing(result_set):
        while result_set.next():
            rows.append(tuple(result_set.getString(column) for column in columns))
    return rows
