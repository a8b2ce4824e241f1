"""Parse a raw CSV record into fields.

A field that starts with a quote is a quoted field, in which a doubled quote is an escaped quote.
Any other quote is literal text, as is anything between a closing quote and the next comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.quoting import literal, quote

_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"'
_QUOTED_IN_ONE_LINE = r'"(?:[^"\n]++|"")*+"'


def is_single_record(column: str, lenient_quotes: bool) -> Column:
    """Check whether all quoted fields are closed and no line break occurs outside them.

    Two records that each lack a closing quote look like one record with a multiline quoted field
    followed by trailing text. Such a field is accepted only with ``lenient_quotes``.
    """
    record = quote(column)
    quoted_prefix = _QUOTED if lenient_quotes else _QUOTED_IN_ONE_LINE
    field_pattern = rf'(?>(?:{quoted_prefix}|(?!"))[^,\r\n]*+|{_QUOTED})'
    record_pattern = literal(rf"\A{field_pattern}(?:,{field_pattern})*+\z")
    is_plain = f"""NOT contains({record}, '"') AND NOT contains({record}, '\\r')"""
    return F.expr(f"({is_plain}) OR {record} RLIKE {record_pattern}")


def field_count(column: str) -> Column:
    """Count the fields in a record. Commas inside quoted fields are not delimiters."""
    record = quote(column)
    quoted_pattern = literal(f"(?<=^|,){_QUOTED}")
    stripped = f"regexp_replace({record}, {quoted_pattern}, '')"
    unquoted_text = f"""if(contains({record}, '"'), {stripped}, {record})"""
    return F.expr(
        f"octet_length({unquoted_text}) - octet_length(replace({unquoted_text}, ',', '')) + 1"
    )


def split_raw_fields(column: str) -> Column:
    """Split a record into raw fields, preserving quotes and escapes."""
    record = quote(column)
    field_pattern = literal(f",((?:{_QUOTED})?[^,]*+)")
    return F.expr(f"""if(contains({record}, '"'),
                         regexp_extract_all(',' || {record}, {field_pattern}),
                         split({record}, ','))""")


def unquote_field(field_sql: str) -> Column:
    """Unquote and unescape a raw CSV field, given as a SQL expression."""
    prefix_pattern = literal(f'^"({_INSIDE_QUOTES})"')
    unescaped = f"""replace(regexp_extract({field_sql}, {prefix_pattern}), '""', '"')"""
    suffix = f"regexp_replace({field_sql}, {prefix_pattern}, '')"
    return F.expr(
        f"""if(startswith({field_sql}, '"'), {unescaped} || {suffix}, {field_sql})"""
    )
