"""Warehouse specification: sources, derived tables and their target namespaces."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import MISSING, dataclass, field, fields, replace
from pathlib import Path
from typing import Any, TypeVar

import yaml

from tallymart.operators.calendar import Calendar
from tallymart.operators.clean import CleaningRules
from tallymart.sources.ingest import Source

Section = TypeVar("Section")


class SpecError(ValueError):
    """Raised when a spec is incomplete or inconsistent."""


@dataclass(frozen=True, kw_only=True)
class CleanTable(CleaningRules):
    """A table built by applying ``CleaningRules`` to ``source``."""

    source: str
    namespace: str | None = None

    @property
    def inputs(self) -> Sequence[str]:
        """The names of the upstream tables."""
        return ()


@dataclass(frozen=True)
class PivotTable:
    """A pivot of the table ``pivot``, with one row per ``key`` and the mean ``value`` per ``label``.

    If ``labels`` is empty, every distinct label gets a column. ``stamp`` adds constant columns.
    """

    pivot: str
    key: Sequence[str]
    label: str
    value: str
    labels: Sequence[object] = ()
    stamp: Mapping[str, object] = field(default_factory=dict)
    columns: Sequence[object] = ()
    namespace: str | None = None

    @property
    def inputs(self) -> Sequence[str]:
        """The names of the upstream tables."""
        return (self.pivot,)


@dataclass(frozen=True)
class JoinTable:
    """An inner join of the tables in ``join`` on ``key``.

    Earlier tables take precedence when column names overlap.
    """

    join: Sequence[str]
    key: Sequence[str]
    match_nulls: bool = False
    columns: Sequence[object] = ()
    namespace: str | None = None

    @property
    def inputs(self) -> Sequence[str]:
        """The names of the upstream tables."""
        return self.join


Table = CleanTable | PivotTable | JoinTable


@dataclass(frozen=True)
class CalendarTable(Calendar):
    """The date dimension. Its namespace is shared with other workloads, so it is never dropped."""

    name: str = "dim_day"
    namespace: str = "public"
    padded_names: bool = True


@dataclass(frozen=True)
class Spec:
    """The complete specification of a warehouse.

    Attributes:
        namespace: The default namespace for tables. A refresh drops and recreates it.
        sources: The source extracts, by name.
        tables: The table definitions by name, in dependency order.
        calendar: The optional date dimension.
        descriptions: Per table, a table comment under ``table`` and column comments under
            ``columns``.
        notes: A source of additional comments, which override those in ``descriptions``.
        analyze: The tables to compute statistics for.
        strict_dates: Whether an unparseable date fails the refresh instead of becoming null.
        report_dates: Whether an extra pass counts and logs the dates that become null.
        before: SQL statements to run once the namespace is reset, before any table is written.
        after: SQL statements to run last. Both hooks support a ``{namespace}`` placeholder.
    """

    namespace: str
    sources: Mapping[str, Source]
    tables: Mapping[str, Table]
    calendar: CalendarTable | None = None
    descriptions: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    notes: Source | None = None
    analyze: Sequence[str] = ()
    strict_dates: bool = False
    report_dates: bool = True
    before: Sequence[str] = ()
    after: Sequence[str] = ()

    def __post_init__(self) -> None:
        defined: set[str] = set()
        for name, table in self.tables.items():
            if isinstance(table, CleanTable):
                _require_subset(
                    [table.source], self.sources, f"Table {name} reads unknown sources"
                )
            _require_subset(
                table.inputs,
                defined,
                f"Table {name} needs tables not defined before it",
            )
            defined.add(name)
        if self.calendar and self.calendar.name in defined:
            raise SpecError(
                f"The calendar and a table are both called {self.calendar.name}"
            )
        _require_subset(self.analyze, self.table_names, "analyze lists unknown tables")
        _require_subset(
            self.descriptions, self.table_names, "descriptions lists unknown tables"
        )

    @property
    def table_names(self) -> list[str]:
        """The names of all published tables, including the calendar."""
        return [*self.tables, *([self.calendar.name] if self.calendar else [])]

    @property
    def clean_tables(self) -> dict[str, CleanTable]:
        """The tables built directly from a source."""
        return {
            name: table
            for name, table in self.tables.items()
            if isinstance(table, CleanTable)
        }

    def namespace_of(self, table: str) -> str:
        """Return the namespace that a table is published in."""
        return self.tables.get(table, self.calendar).namespace or self.namespace

    def under(self, base_dir: str) -> Spec:
        """Return a copy of the spec with relative paths resolved against ``base_dir``."""

        def resolve_path(source: Source) -> Source:
            if source.path.startswith("/") or ":/" in source.path:
                return source
            return replace(source, path=f"{base_dir.rstrip('/')}/{source.path}")

        sources = {name: resolve_path(source) for name, source in self.sources.items()}
        return replace(
            self, sources=sources, notes=self.notes and resolve_path(self.notes)
        )

    def only(self, names: Iterable[str]) -> Spec:
        """Return a copy of the spec limited to the named tables and their upstream dependencies."""
        selected = set(names)
        _require_subset(selected, self.table_names, "The spec lacks the tables")
        for name in reversed(list(self.tables)):
            if name in selected:
                selected.update(self.tables[name].inputs)
        used_sources = {
            table.source
            for name, table in self.clean_tables.items()
            if name in selected
        }
        return replace(
            self,
            sources={
                name: source
                for name, source in self.sources.items()
                if name in used_sources
            },
            tables={
                name: table for name, table in self.tables.items() if name in selected
            },
            calendar=(
                self.calendar
                if self.calendar and self.calendar.name in selected
                else None
            ),
            descriptions={
                name: desc
                for name, desc in self.descriptions.items()
                if name in selected
            },
            analyze=[name for name in self.analyze if name in selected],
        )


def load_spec(path: str | Path) -> Spec:
    """Read a spec from a YAML or JSON file."""
    return parse_spec(yaml.safe_load(Path(path).read_text(encoding="utf-8")))


def parse_spec(document: Mapping[str, Any]) -> Spec:
    """Build a spec from plain mappings.

    Unknown keys raise an error, so a misspelled rule is never silently ignored.
    """
    config = dict(_require_mapping(document, "the spec"))
    config["sources"] = {
        name: _parse_section(Source, source, f"source {name}")
        for name, source in _require_mapping(config.get("sources"), "sources").items()
    }
    config["tables"] = {
        name: _parse_table(table, f"table {name}")
        for name, table in _require_mapping(config.get("tables"), "tables").items()
    }
    for name, section_cls in (("calendar", CalendarTable), ("notes", Source)):
        if config.get(name) is not None:
            config[name] = _parse_section(section_cls, config[name], name)
    for name, comments in _require_mapping(
        config.get("descriptions", {}), "descriptions"
    ).items():
        context = f"the description of {name}"
        _require_subset(
            _require_mapping(comments, context),
            ("table", "columns"),
            f"Unknown keys in {context}",
        )
    return _parse_section(Spec, config, "the spec")


def _parse_table(config: Any, context: str) -> Table:
    for key, table_cls in (
        ("source", CleanTable),
        ("pivot", PivotTable),
        ("join", JoinTable),
    ):
        if key in _require_mapping(config, context):
            return _parse_section(table_cls, config, context)
    raise SpecError(f"One of source, pivot and join is needed in {context}")


def _parse_section(section_cls: type[Section], config: Any, context: str) -> Section:
    fields_by_name = {f.name: f for f in fields(section_cls)}
    required = [
        name
        for name, f in fields_by_name.items()
        if f.default is f.default_factory is MISSING
    ]
    _require_subset(
        _require_mapping(config, context), fields_by_name, f"Unknown keys in {context}"
    )
    _require_subset(required, config, f"Keys are missing in {context}")

    def coerce_value(name: str, value: Any) -> Any:
        if fields_by_name[name].type.startswith("Sequence") and not isinstance(
            value, list | tuple
        ):
            return [value]
        if fields_by_name[name].type == "dt.date" and isinstance(value, str):
            return dt.date.fromisoformat(value)
        return value

    try:
        return section_cls(
            **{name: coerce_value(name, value) for name, value in config.items()}
        )
    except ValueError as error:
        raise SpecError(f"In {context}: {error}") from error


def _require_mapping(value: Any, context: str) -> Mapping[str, Any]:
    if not isinstance(value, Mapping):
        raise SpecError(f"Expected keys and values for {context}")
    return value


def _require_subset(
    names: Iterable[str], superset: Iterable[str], message: str
) -> None:
    if unmatched := sorted(set(names).difference(superset), key=str):
        raise SpecError(f"{message}: {unmatched}")
