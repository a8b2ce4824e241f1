"""DuckDB reference queries for the shop jobs."""

from tallymart.jobs.extracts_sql import split_records

RELEASES = f"(FROM {split_records('releases')} WHERE len(fields) <= 9)"
SALES = f"(FROM {split_records('release_sales')} WHERE len(fields) <= 4)"

# Maps each date regex to the strptime formats to try on matching strings.
DATE_FORMATS = {
    r"\d{8}": ["%Y%m%d"],
    **{rf"\d{{4}}[{s}]\d\d?[{s}]\d\d?": [f"%Y{s}%m{s}%d"] for s in "-/."},
    **{
        rf"\d\d?[{s}]\d\d?[{s}]\d{{4}}": [f"%m{s}%d{s}%Y", f"%d{s}%m{s}%Y"]
        for s in "-/."
    },
    r"[A-Za-z]+ \d\d?,? \d{4}": ["%B %d, %Y", "%b %d, %Y", "%B %d %Y", "%b %d %Y"],
    **{
        rf"\d\d?{s}[A-Za-z]+{s}\d{{4}}": [f"%d{s}%B{s}%Y", f"%d{s}%b{s}%Y"]
        for s in " -"
    },
}


def parse_mixed_date(text: str) -> str:
    """Return a SQL expression that parses ``text`` as a date in any supported format."""
    attempts = ", ".join(
        f"try_strptime(regexp_extract({text}, '^ *({pattern})([ T]|$)', 1), {formats})"
        for pattern, formats in DATE_FORMATS.items()
    )
    return f"[day::DATE FOR day IN [{attempts}] IF year(day) > 0][1]"


PARSE_MIXED_DATES = rf"""
    SELECT source_table, column_name, raw_value, {parse_mixed_date("raw_value")} AS parsed_day,
           CASE WHEN parsed_day IS NULL THEN 'unreadable'
                WHEN regexp_matches(raw_value, '^ *\d\d?[-/.]\d')
                     AND day(parsed_day) <= 12 AND day(parsed_day) <> month(parsed_day)
                     THEN 'ambiguous'
                ELSE 'read' END AS outcome,
           row_count
    FROM (SELECT *, count(*) AS row_count FROM (
              SELECT 'releases_csv', 'released', fields[8] FROM {RELEASES}
              UNION ALL SELECT 'releases_csv', 'load_date', fields[9] FROM {RELEASES}
              UNION ALL SELECT 'release_sales_csv', 'load_date', fields[4] FROM {SALES}
          ) cells(source_table, column_name, raw_value)
          WHERE raw_value IS NOT NULL GROUP BY ALL)"""

RELEASE_OUTLET_SALES = f"""
    SELECT release_id, release_name, released, outlet, mean_units
    FROM (SELECT fields[1]::BIGINT AS release_id, fields[2] AS release_name,
                 {parse_mixed_date("fields[8]")} AS released
          FROM {RELEASES}
          QUALIFY row_number() OVER (PARTITION BY release_id ORDER BY record_no DESC) = 1)
    JOIN (SELECT fields[1]::BIGINT AS release_id, fields[2] AS outlet,
                 avg(fields[3]::BIGINT) AS mean_units
          FROM {SALES} GROUP BY ALL) USING (release_id)
    WHERE outlet IS NOT NULL AND mean_units IS NOT NULL"""
