"""Clean a raw table using declarative rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import parse_iso_date_prefix, parse_date_with_patterns
from tallymart.functions.quoting import quote, quote_identifiers
from tallymart.functions.text import looked_up
from tallymart.operators.dedup import Order, deduplicate, order_columns, validate_keep

Lookup = Mapping[object, object] | Callable[[Column], Column]
DatePatterns = Mapping[str, str | Sequence[str]]


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one table, applied in the order listed. Later rules use the renamed columns.

    Attributes:
        rename: Mapping of old to new column names.
        recode: Per column, a value mapping or a function that transforms the column.
        dates: Columns to convert to dates.
        date_patterns: For each date column that is not an ISO string, one or more Spark datetime
            patterns, tried in order. The pattern ``mixed`` parses all common formats.
        key: The deduplication key columns. If empty, deduplication is skipped.
        keep: Which row to keep for a duplicate key: ``last``, ``first`` or ``none``.
        stamp: Constant columns to add or overwrite.
        columns: The output columns, in order. Defaults to all columns.
    """

    rename: Mapping[str, str] = field(default_factory=dict)
    recode: Mapping[str, Lookup] = field(default_factory=dict)
    dates: Sequence[str] = ()
    date_patterns: DatePatterns = field(default_factory=dict)
    key: Sequence[str] = ()
    keep: str = "last"
    stamp: Mapping[str, object] = field(default_factory=dict)
    columns: Sequence[str] = ()

    def __post_init__(self) -> None:
        validate_keep(self.keep)


def clean(
    df: DataFrame, rules: CleaningRules, order_by: Order | None = None
) -> DataFrame:
    """Apply ``rules`` to ``df``. ``order_by`` orders the rows within each key for deduplication."""
    df = rename_columns(df, rules.rename)
    df = recode_values(df, rules.recode)
    df = normalize_dates(df, rules.dates, rules.date_patterns)
    if rules.key:
        if rules.columns:
            required_cols = {
                *map(str, rules.columns),
                *rules.key,
                *order_columns(order_by),
            }
            df = df.drop(*[name for name in df.columns if name not in required_cols])
        df = deduplicate(df, rules.key, order_by, rules.keep)
    df = stamp(df, rules.stamp)
    return select_columns(df, rules.columns) if rules.columns else df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, so names can be swapped or chained. Missing columns are ignored."""
    if not mapping:
        return df
    new_names = [mapping.get(name, name) for name in df.columns]
    if duplicates := [name for name, count in Counter(new_names).items() if count > 1]:
        raise ValueError(f"Renaming would leave several columns called {duplicates}")
    return df.toDF(*new_names)


def recode_values(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Map each listed column through its lookup. Unmapped values become null."""
    return df.withColumns(build_recode_columns(lookups)) if lookups else df


def normalize_dates(
    df: DataFrame,
    columns: Sequence[str],
    patterns: DatePatterns | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert strings or timestamps to dates. Unparseable values become null, or raise if ``strict``."""
    date_exprs = build_date_columns(df, columns, patterns)
    if strict:
        date_exprs = {
            name: F.coalesce(expr, _raise_on_unparsed_text(name))
            for name, expr in date_exprs.items()
        }
    return df.withColumns(date_exprs) if date_exprs else df


def stamp(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add or overwrite columns with constant values."""
    literals = {name: F.lit(value) for name, value in constants.items()}
    return df.withColumns(literals) if literals else df


def select_columns(df: DataFrame, columns: Sequence[object]) -> DataFrame:
    """Select the listed columns, in order. Numbers are treated as pivot column names."""
    available = df.columns
    if missing := [name for name in map(str, columns) if name not in available]:
        raise ValueError(f"There is no column {missing} among {available}")
    return df.selectExpr(*quote_identifiers(columns))


def build_recode_columns(lookups: Mapping[str, Lookup]) -> dict[str, Column]:
    """Return the recoding expressions, keyed by column name."""
    return {
        name: (
            lookup(F.col(quote(name))) if callable(lookup) else looked_up(name, lookup)
        )
        for name, lookup in lookups.items()
    }


def build_date_columns(
    df: DataFrame, columns: Sequence[str], patterns: DatePatterns | None = None
) -> dict[str, Column]:
    """Return the date conversion expressions, keyed by column name."""
    dtypes = dict(df.dtypes) if columns else {}

    def build_date_expr(name: str) -> Column:
        if patterns and name in patterns:
            return parse_date_with_patterns(name, patterns[name])
        if dtypes.get(name) in ("date", "timestamp", "timestamp_ntz"):
            return F.to_date(quote(name))
        return parse_iso_date_prefix(name)

    return {name: build_date_expr(name) for name in columns}


def _raise_on_unparsed_text(name: str) -> Column:
    text = F.col(quote(name))
    message = F.concat(F.lit(f"Unreadable date in {name}: "), text)
    return F.when(text.isNotNull(), F.raise_error(message))
