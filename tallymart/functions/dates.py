"""Parse date strings and derive calendar attributes. All results are time zone independent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, quote

# English month and weekday names, and their padded width (the length of the longest name).
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
NAME_WIDTH = 9

# Sentinel pattern that selects all formats supported by ``parse_mixed_date``.
MIXED = "mixed"

_YEAR = "(?<y>(?!0000)[0-9]{4})"
_NUMBER = "[0-9]{1,2}"
_MONTH = f"(?<m>(?i:{'|'.join(f'{name}|{name[:3]}' for name in MONTH_NAMES)}))"

# Date regexes with named groups for year, month and day. The first to yield a valid date is used,
# so month-first takes precedence over day-first for ambiguous values.
_MIXED_DATE_PATTERNS = (
    rf"{_YEAR}(?<s>[-/.])(?<m>{_NUMBER})\k<s>(?<d>{_NUMBER})",
    rf"{_YEAR}(?<m>[0-9]{{2}})(?<d>[0-9]{{2}})",
    rf"(?<m>{_NUMBER})(?<s>[-/.])(?<d>{_NUMBER})\k<s>{_YEAR}",
    rf"(?<d>{_NUMBER})(?<s>[-/.])(?<m>{_NUMBER})\k<s>{_YEAR}",
    rf"{_MONTH} (?<d>{_NUMBER}),? {_YEAR}",
    rf"(?<d>{_NUMBER})(?<s>[ -]){_MONTH}\k<s>{_YEAR}",
)


def parse_iso_date_prefix(column: str) -> Column:
    """Parse the first ten characters as a YYYY-MM-DD date, returning null if invalid.

    Any suffix is ignored, so ``2022-03-05T23:30:00-05:00`` parses as March 5.
    """
    # Spark's cast also accepts signs, padding, year 0 and one-digit parts. Checking three bytes
    # rejects those at half the cost of a regex, and this runs on every row of the largest tables.
    string_sql = f"string({quote(column)})"
    return F.expr(f"""
        CASE WHEN {string_sql} >= '0001'
              AND substring(binary({string_sql}), 5, 1) = binary('-')
              AND substring(binary({string_sql}), 8, 1) = binary('-')
              AND substring(binary({string_sql}), 10, 1) BETWEEN binary('0') AND binary('9')
             THEN try_cast(left({string_sql}, 10) AS DATE) END""")


def parse_date_with_patterns(column: str, patterns: str | Sequence[str]) -> Column:
    """Parse a date using the first matching pattern (a Spark datetime pattern or ``MIXED``)."""
    string_col = F.expr(f"string({quote(column)})")
    patterns = [patterns] if isinstance(patterns, str) else patterns
    candidates = [
        parse_mixed_date(column) if fmt == MIXED else F.try_to_date(string_col, fmt)
        for fmt in patterns
    ]
    return F.coalesce(*candidates)


def parse_mixed_date(column: str) -> Column:
    """Parse a date in any common numeric or English format, returning null if invalid.

    ``2022/3/5``, ``20220305``, ``03.05.2022``, ``Mar 5, 2022`` and ``05-Mar-2022`` are all March 5.
    Leading and trailing spaces are ignored, as is any suffix starting with a space or ``T``.
    """
    string_sql = f"string({quote(column)})"
    months = ", ".join(literal(name[:3].lower()) for name in MONTH_NAMES)

    def build_parse_sql(pattern: str) -> str:
        anchored_pattern = literal(rf"(?s)\A *{pattern}(?:[ T].*)?\z")
        groups = [literal("${" + name + "}") for name in "ymd"]
        year, month, day = (
            f"regexp_replace({string_sql}, {anchored_pattern}, {group})"
            for group in groups
        )
        if _MONTH in pattern:
            month = f"array_position(array({months}), lower(left({month}, 3)))"
        date_string = f"concat_ws('-', {year}, {month}, {day})"
        return f"CASE WHEN {string_sql} RLIKE {anchored_pattern} THEN try_cast({date_string} AS DATE) END"

    return F.expr(f"coalesce({', '.join(map(build_parse_sql, _MIXED_DATE_PATTERNS))})")


def is_ambiguous(column: str) -> Column:
    """Check whether a string starts with two different numbers that could each be the month."""
    month = "0?(1[0-2]|[1-9])"
    pattern = rf"\A *{month}[-/.](?!0?\1[-/.]){month}[-/.]"
    return F.expr(f"string({quote(column)}) RLIKE {literal(pattern)}")


def calendar_fields(column: str, padded: bool = True) -> dict[str, Column]:
    """Return the thirteen date dimension attributes for a date column, keyed by name.

    ``week_of_year`` is the ISO week while ``_year`` is the calendar year. ``month_start_day`` and
    ``month_end_day`` are weekday names; ``last_day_of_month`` is the number of days in the month.
    """
    date_sql = quote(column)

    def build_name_sql(index_sql: str, names: Sequence[str]) -> str:
        choices = (
            literal(name.ljust(NAME_WIDTH) if padded else name) for name in names
        )
        return f"elt({index_sql}, {', '.join(choices)})"

    def build_weekday_sql(date_expr: str) -> str:
        return build_name_sql(f"weekday({date_expr}) + 1", WEEKDAY_NAMES)

    fields = {
        "day_of_month": f"dayofmonth({date_sql})",
        "month_num": f"month({date_sql})",
        "quarter": f"quarter({date_sql})",
        "_year": f"year({date_sql})",
        "month_name": build_name_sql(f"month({date_sql})", MONTH_NAMES),
        "day_of_week": build_weekday_sql(date_sql),
        "day_of_year": f"dayofyear({date_sql})",
        "week_of_year": f"weekofyear({date_sql})",
        "day_of_quarter": f"datediff({date_sql}, trunc({date_sql}, 'quarter')) + 1",
        "month_start_day": build_weekday_sql(f"trunc({date_sql}, 'month')"),
        "month_end_day": build_weekday_sql(f"last_day({date_sql})"),
        "last_day_of_month": f"dayofmonth(last_day({date_sql}))",
        "total_days_in_year": f"dayofyear(make_date(year({date_sql}), 12, 31))",
    }
    return {name: F.expr(expression) for name, expression in fields.items()}
