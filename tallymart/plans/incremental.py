"""Refresh a warehouse incrementally from new batches, without reprocessing earlier extracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tallymart.functions.quoting import quote_identifiers
from tallymart.operators.clean import clean
from tallymart.operators.joins import join
from tallymart.operators.union import union_all
from tallymart.parallel import run_parallel
from tallymart.plans.spec import CleanTable, JoinTable, PivotTable, Spec, SpecError
from tallymart.plans.tables import build_all_tables
from tallymart.sinks.catalog import Catalog
from tallymart.sinks.keyed import KeyedTable
from tallymart.sinks.publish import publish_together
from tallymart.sources.positions import POSITION
from tallymart.workspace import WorkingTables, materialized


class IncrementalRefresh:
    """Incrementally maintains a spec's pivots and joins along with their upstream cleaned tables.

    Each batch is upserted into the cleaned tables, and the reports are then recomputed for the
    affected keys only. Both steps are idempotent, so an interrupted run can be recovered by
    reapplying the batch. Tables published by a full refresh can be used as the starting point.

    Args:
        reports: The pivots and joins to maintain, which must share the same key. Defaults to all
            those in the spec.
        by_position: If true, an incoming row replaces an existing one only if its position is equal
            or higher, as required for out-of-order feeds. The cleaned tables then store positions.
            Otherwise each batch takes precedence over all earlier ones.
    """

    def __init__(
        self,
        catalog: Catalog,
        spec: Spec,
        reports: Sequence[str] = (),
        by_position: bool = False,
    ) -> None:
        self.spark = catalog.spark
        self.spec = spec.only(reports) if reports else spec
        self.reports = reports or [
            name for name in spec.tables if name not in spec.clean_tables
        ]
        self.key = _get_shared_key(spec, self.reports)
        self.by_position = by_position
        _validate_mergeable(self.spec)
        self.tables = {
            name: KeyedTable(
                catalog.namespace(spec.namespace_of(name)),
                name,
                table.key,
                newest_by=(
                    [POSITION] if by_position and isinstance(table, CleanTable) else ()
                ),
            )
            for name, table in self.spec.tables.items()
            if name in self.reports or isinstance(table, CleanTable)
        }

    def missing_tables(self) -> list[str]:
        """Return the names of the tables that do not exist yet."""
        return [name for name, table in self.tables.items() if not table.exists()]

    def store(self, raw_dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite all tables from full extracts, keyed by source name."""

        def write_table(name: str, df: DataFrame) -> None:
            self.tables[name].store(df)

        cleaned_dfs = self._clean(raw_dfs)
        publish_together(cleaned_dfs, write_table)
        publish_together(
            self._derive({name: self.tables[name].read() for name in cleaned_dfs}),
            write_table,
        )

    def create(self, template_dfs: Mapping[str, DataFrame]) -> None:
        """Create any missing tables as empty, using the source schemas from ``template_dfs``."""
        if missing := self.missing_tables():
            cleaned_dfs = self._clean(template_dfs)
            table_dfs = cleaned_dfs | self._derive(cleaned_dfs)
            for name in missing:
                self.tables[name].create(table_dfs[name])

    def apply(self, batch: Mapping[str, DataFrame]) -> None:
        """Upsert a batch from some or all sources. Keys may be added to or removed from reports.

        Only the incoming rows and their report rows are written. Existing rows for the affected
        keys are read to recompute the reports, but are not rewritten.
        """
        lazy_dfs = self._clean(batch)
        with WorkingTables() as working_tables:
            cleaned_dfs = run_parallel(
                self.spark, lambda name: working_tables.keep(lazy_dfs[name]), lazy_dfs
            )
            publish_together(cleaned_dfs, lambda name, df: self.tables[name].upsert(df))
            self._recompute_reports(cleaned_dfs)

    def compact(self) -> None:
        """Compact applied batches into their tables and compute statistics for ``spec.analyze``."""

        def compact_table(name: str) -> None:
            self.tables[name].compact()
            if name in self.spec.analyze:
                self.tables[name].namespace.analyze(name)

        run_parallel(self.spark, compact_table, self.tables)

    def read(self, table: str) -> DataFrame:
        """Read a stored report or cleaned table."""
        return self.tables[table].read()

    def _recompute_reports(self, batch: Mapping[str, DataFrame]) -> None:
        spec = self.spec.only(self.reports)
        incoming_dfs = [batch[name] for name in spec.clean_tables if name in batch]
        if not incoming_dfs:
            return

        # Only null-safe joins produce rows for null keys. Without one, plain equality is sufficient
        # and preserves the partitioning that the downstream pivots and joins need.
        match_nulls = any(
            isinstance(table, JoinTable) and table.match_nulls
            for table in spec.tables.values()
        )
        keys_df = union_all(
            df.selectExpr(*quote_identifiers(self.key)) for df in incoming_dfs
        )
        with materialized(keys_df.distinct()) as affected_keys_df:
            affected_dfs = {
                name: join(
                    self.read(name),
                    affected_keys_df,
                    self.key,
                    "left_semi",
                    match_nulls,
                )
                for name in spec.clean_tables
            }
            publish_together(
                self._derive(affected_dfs),
                lambda name, df: self.tables[name].restate(affected_keys_df, df),
            )

    def _clean(self, raw_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        cleaned_dfs = {}
        for name, table in self.spec.clean_tables.items():
            if table.source in raw_dfs:
                columns = table.columns and [*table.columns, POSITION]
                df = clean(
                    raw_dfs[table.source], replace(table, columns=columns), POSITION
                )
                cleaned_dfs[name] = df if self.by_position else df.drop(POSITION)
        return cleaned_dfs

    def _derive(self, cleaned_dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        table_dfs = build_all_tables(
            self.spec, {name: df.drop(POSITION) for name, df in cleaned_dfs.items()}
        )
        return {name: table_dfs[name] for name in self.reports}


def _get_shared_key(spec: Spec, reports: Sequence[str]) -> list[str]:
    """Return the key shared by all reports.

    It must be a prefix of every upstream table's key, so each can be filtered to a batch's keys.
    """
    key = list(spec.tables[reports[0]].key) if reports else []
    for name, table in spec.only(reports).tables.items():
        if list(table.key if name in reports else table.key[: len(key)]) != key:
            raise SpecError(f"To be kept up to date, {name} must be keyed by {key}")
    return key


def _validate_mergeable(spec: Spec) -> None:
    for name, table in spec.tables.items():
        if isinstance(table, CleanTable) and not (table.key and table.keep == "last"):
            raise SpecError(
                f"To be kept up to date, {name} must keep the last row of a key"
            )
        if isinstance(table, PivotTable) and not table.labels:
            raise SpecError(f"To be kept up to date, {name} must list its labels")
