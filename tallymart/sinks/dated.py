"""Tables partitioned and sorted to minimize the data scanned by date lookups."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, quote
from tallymart.sinks.catalog import Namespace

MONTH = "year_month"


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by the month of the date column ``day`` and sorted by that column.

    Lookups skip other months through partition pruning and other days through Parquet statistics.
    """

    namespace: Namespace
    name: str
    day: str

    def store(self, df: DataFrame, position_column: str) -> None:
        """Replace the table. Also sorting by ``position_column`` lets a skewed date span files."""
        with_month_df = df.withColumn(MONTH, F.expr(_year_month_sql(quote(self.day))))
        sorted_df = with_month_df.orderBy(
            MONTH, quote(self.day), quote(position_column)
        )
        self.namespace.replace(self.name, sorted_df, partition_by=MONTH)

    def between(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Return the rows from ``start_date`` to ``end_date``, inclusive."""
        start = literal(start_date)
        end = literal(end_date)
        return (
            self.namespace.read(self.name)
            .filter(
                f"{MONTH} BETWEEN {_year_month_sql(start)} AND {_year_month_sql(end)}"
            )
            .filter(f"{quote(self.day)} BETWEEN {start} AND {end}")
            .drop(MONTH)
        )


def _year_month_sql(date_expr: str) -> str:
    return f"(year({date_expr}) * 100 + month({date_expr}))"
