"""Tables with one row per key that support batch upserts.

A batch's keys are usually spread across the table, so copy-on-write would rewrite everything.
Instead, each batch is appended as a partition of a change table, and the table is replaced by a
merge-on-read view of the latest row per key. ``compact`` turns it back into a plain table.

A table partitioned by a key column, such as a day, has its affected partitions overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import (
    format_column_list,
    literal,
    quote,
    quote_identifiers,
)
from tallymart.operators.joins import join
from tallymart.operators.merge import upsert_latest
from tallymart.sinks.catalog import (
    BACKING_TABLE_MARKER,
    Namespace,
    collect_partition_values,
)

_DELIVERY_NO = "delivery__no"
_TOMBSTONE = "key__removed"


@dataclass(frozen=True)
class KeyedTable:
    """A catalog table with a unique key.

    Attributes:
        divided_by: Optional partition column. Must be one of the key columns.
        newest_by: Version columns. An existing row with higher values takes precedence over an
            incoming row.
    """

    namespace: Namespace
    name: str
    keys: Sequence[str]
    divided_by: str | None = None
    newest_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.divided_by and self.divided_by not in self.keys:
            raise ValueError(
                f"{self.name} can only be divided by one of its keys {self.keys}"
            )

    def exists(self) -> bool:
        """Complete any interrupted operation, then return whether the table exists."""
        if self.namespace.recover(self.name):
            return True
        if base_exists := self.namespace.has(self._base):
            self._create_view()
        return base_exists

    def store(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. A new table is visible only once fully written."""
        self.exists()
        self.namespace.replace(self.name, self._laid_out(df), self.divided_by)

    def create(self, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        if not self.exists():
            self.namespace.create_table(
                self.name, dict(template_df.dtypes), self.divided_by
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.namespace.read(self.name)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key and must not read this table."""
        if self.divided_by:
            self.merge(
                updates_df,
                lambda df: upsert_latest(df, updates_df, self.keys, self.newest_by),
            )
        else:
            self._append(updates_df)

    def restate(self, keys_df: DataFrame, updates_df: DataFrame) -> None:
        """Delete the keys in ``keys_df`` and insert ``updates_df``, which has some or all of them."""
        if self.divided_by or self.newest_by:
            raise ValueError(f"No keys can be removed from {self.name}")
        flagged_df = updates_df.withColumn(_TOMBSTONE, F.lit(False))
        changes_df = join(keys_df, flagged_df, self.keys, "left", match_nulls=True)
        self._append(changes_df.fillna({_TOMBSTONE: True}))

    def merge(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions in ``keys_df``, or to all rows if unpartitioned."""
        self.exists()
        if not self.divided_by:
            self.namespace.rewrite(self.name, transform(self.read()))
        elif partitions := collect_partition_values(keys_df, self.divided_by):
            merged_df = self._laid_out(
                transform(
                    self.read().filter(
                        partition_filter_sql(self.divided_by, partitions)
                    )
                )
            )
            self.namespace.replace_partitions(
                self.name, merged_df, self.divided_by, partitions
            )

    def compact(self) -> None:
        """Merge the appended changes into the table to speed up reads."""
        if self.exists() and self.namespace.has(self._base):
            self.namespace.rewrite(self.name, self.read())

    @property
    def _base(self) -> str:
        return f"{self.name}{BACKING_TABLE_MARKER}base"

    @property
    def _deliveries(self) -> str:
        return f"{self.name}{BACKING_TABLE_MARKER}deliveries"

    def _append(self, changes_df: DataFrame) -> None:
        namespace = self.namespace
        if self.exists() and not namespace.has(self._base):
            schema = {
                **dict(self.read().dtypes),
                _TOMBSTONE: "boolean",
                _DELIVERY_NO: "int",
            }
            namespace.drop_table(self._deliveries)
            namespace.create_table(self._deliveries, schema, _DELIVERY_NO)
            namespace.rename(self.name, self._base)
            self._create_view()
        batch_number = namespace.partition_count(self._deliveries) + 1
        namespace.write_partition(
            self._deliveries, changes_df, _DELIVERY_NO, batch_number
        )

    def _create_view(self) -> None:
        """Create the merge-on-read view, deduplicating only the keys in the change table.

        Finding those keys in the base table takes a second scan of the changes. The base is
        immutable while the view exists, so it is omitted if empty, as it is for a new stream.
        """
        self.namespace.refresh(self._base)
        base_df = self.namespace.read(self._base)
        base_table, change_table = map(
            self.namespace.qualified, (self._base, self._deliveries)
        )
        join_condition = " AND ".join(
            f"b.{key} <=> d.{key}" for key in quote_identifiers(self.keys)
        )
        join_clause = f"{change_table} d ON {join_condition}"
        unchanged_queries = []
        version_queries = [f"SELECT * FROM {change_table}"]
        if base_df.inputFiles():
            unchanged_queries.append(
                f"SELECT * FROM {base_table} b ANTI JOIN {join_clause}"
            )
            if self.newest_by:
                version_queries.append(
                    f"SELECT *, false, 0 FROM {base_table} b SEMI JOIN {join_clause}"
                )
        row_columns = format_column_list([*base_df.columns, _TOMBSTONE])
        order_columns = format_column_list([*self.newest_by, _DELIVERY_NO])
        latest_query = f"""
            SELECT {", ".join(f"winner.{name}" for name in quote_identifiers(base_df.columns))}
            FROM (SELECT max_by(struct({row_columns}), struct({order_columns})) AS winner
                  FROM ({" UNION ALL ".join(version_queries)})
                  GROUP BY {format_column_list(self.keys)})
            WHERE winner.{_TOMBSTONE} IS NOT TRUE"""
        query = " UNION ALL ".join([*unchanged_queries, latest_query])
        self.namespace.create_view(
            self.name, query, self.namespace.descriptions(self._base)
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Cluster rows by the partition column for writing; rebalancing splits large partitions."""
        return df.hint("rebalance", self.divided_by) if self.divided_by else df


def partition_filter_sql(column: str, values: set[object]) -> str:
    """Return a SQL predicate that matches the given partition values."""
    predicate = (
        f"{quote(column)} IN ({', '.join(map(literal, values))})" if values else "false"
    )
    return f"{predicate} OR {quote(column)} IS NULL" if None in values else predicate
