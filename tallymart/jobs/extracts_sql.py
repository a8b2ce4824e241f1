"""DuckDB subqueries for the warehouse tables, over views named after the extracts.

They reimplement every rule instead of reading the spec, so they also validate the spec.
"""

from __future__ import annotations

from collections.abc import Mapping

COUNTERS = "watching, completed, on_hold, dropped, plan_to_watch, total"

HEADERS = {
    "all_anime": "id title status rating score favorites airing aired_from aired_to load_date",
    "anime_stats": "anime_id watching completed on_hold dropped plan_to_watch total load_date",
    "anime_scores": "anime_id score votes percentage load_date",
}
NUMBER_TYPES = {
    "all_anime": {"id": "BIGINT", "score": "DOUBLE", "favorites": "BIGINT"},
    "anime_stats": dict.fromkeys(["anime_id", *COUNTERS.split(", ")], "BIGINT"),
    "anime_scores": {
        "anime_id": "BIGINT",
        "score": "BIGINT",
        "votes": "BIGINT",
        "percentage": "DOUBLE",
    },
}
NUMBER_PATTERNS = {
    "BIGINT": "' *[+-]?[0-9]+ *'",
    "DOUBLE": r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'",
}

# CSV field values that are treated as null.
MISSING_TOKENS_SQL = """['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']"""


def day(column: str) -> str:
    """Return SQL that parses the ISO date prefix of a string column, or null if invalid."""
    return f"""CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND left({column}, 4) <> '0000' THEN TRY_CAST(left({column}, 10) AS DATE) END"""


def select_last_per_key(relation: str, key: str, order_by: str = "row_no DESC") -> str:
    """Return SQL that deduplicates to the last row per key and drops ``row_no``."""
    return f"""(SELECT * EXCLUDE (row_no) FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def split_records(extract: str) -> str:
    """Return SQL that splits non-blank CSV records into ``fields``, with missing values as null."""
    quoted_prefix_pattern = """'^"((?:[^"]|"")*)"'"""
    unquoted = f"""replace(regexp_extract(f, {quoted_prefix_pattern}, 1), '""', '"')
        || regexp_replace(f, {quoted_prefix_pattern}, '')"""
    return f"""(
        SELECT *, [if(list_contains({MISSING_TOKENS_SQL}, text), NULL, text) FOR text IN
                   [{unquoted} FOR f IN
                    regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*")?[^,]*)', 1)]] AS fields
        FROM {extract}_csv WHERE NOT regexp_full_match(record, ' *'))"""


def parsed_records(extract: str) -> str:
    """Return SQL that casts an export's accepted records to the schema of the typed extract."""
    column_names = HEADERS[extract].split()
    columns = []
    for column_no, name in enumerate(column_names, start=1):
        value = f"fields[{column_no}]"
        if sql_type := NUMBER_TYPES[extract].get(name):
            is_parseable = f"regexp_full_match({value}, {NUMBER_PATTERNS[sql_type]})"
            value = f"CASE WHEN {is_parseable} THEN TRY_CAST({value} AS {sql_type}) END"
        columns.append(f"{value} AS {name}")
    return f"""(SELECT record_no AS row_no, {", ".join(columns)}
        FROM {split_records(extract)} WHERE len(fields) <= {len(column_names)})"""


def clean_title_rows(relation: str = "all_anime") -> str:
    """Return SQL that cleans every row of a titles extract, without deduplicating."""
    return f"""(
        SELECT row_no, id AS anime_id, title AS anime_title, status, rating, score, favorites,
               CASE airing WHEN 't' THEN true WHEN 'f' THEN false END AS airing,
               {day("aired_from")} AS aired_from, {day("aired_to")} AS aired_to,
               {day("load_date")} AS load_date
        FROM {relation})"""


def with_load_date(relation: str) -> str:
    """Return SQL that parses ``load_date`` as a date in a stats or scores extract."""
    return f"(SELECT * REPLACE ({day('load_date')} AS load_date) FROM {relation})"


def build_histogram_sql(scores: str, measure: str) -> str:
    """Return SQL that pivots to one row per title with the mean ``measure`` for each score."""
    pivot_columns = ", ".join(
        f'avg({measure}) FILTER (score = {n}) AS "{n}"' for n in range(1, 11)
    )
    return f"""(
        SELECT anime_id, DATE '2022-06-27' AS load_date, {pivot_columns} FROM {scores}
        WHERE anime_id IS NOT NULL AND score IS NOT NULL AND {measure} IS NOT NULL
        GROUP BY anime_id)"""


def build_mart_sql(titles: str, stats: str, scores: str, measure: str) -> str:
    """Return SQL that joins the three cleaned tables into a wide mart."""
    return f"""(
        SELECT anime_id, t.load_date, anime_title, status, rating, score, favorites, airing,
               aired_from, aired_to, {COUNTERS}, h.* EXCLUDE (anime_id, load_date)
        FROM {titles} t
        JOIN {build_histogram_sql(scores, measure)} h USING (anime_id)
        JOIN {stats} s USING (anime_id))"""


def warehouse(raw_titles: str, raw_stats: str, raw_scores: str) -> dict[str, str]:
    """Return SQL for the seven tables built from the three raw extracts, keyed by table name."""
    titles = select_last_per_key(clean_title_rows(raw_titles), "anime_id")
    stats = select_last_per_key(with_load_date(raw_stats), "anime_id")
    scores = select_last_per_key(with_load_date(raw_scores), "anime_id, score")
    return {
        "all_anime": titles,
        "stats": stats,
        "scores": scores,
        "anime_votes_raw": build_histogram_sql(scores, "votes"),
        "anime_votes_pct": build_histogram_sql(scores, "percentage"),
        "anime_stats_and_scores_raw": build_mart_sql(titles, stats, scores, "votes"),
        "anime_stats_and_scores_pct": build_mart_sql(
            titles, stats, scores, "percentage"
        ),
    }


def unpivot_table(table: str) -> str:
    """Return SQL that unpivots a table to ``column_name``, ``type_name`` and ``text`` per value."""
    return f"""(
        SELECT column_name, cell.type_name, cell.text
        FROM (UNPIVOT (SELECT {{'type_name': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}}
                       FROM {table})
              ON COLUMNS(*) INTO NAME column_name VALUE cell))"""


def profile_tables(tables: Mapping[str, str]) -> str:
    """Return SQL that profiles each table's size, null count, key range and numeric sum."""
    is_key = "column_name IN ('anime_id', 'day_key')"
    return " UNION ALL ".join(f"""SELECT '{name}' AS table_name,
                   count(*) FILTER ({is_key}) AS row_count,
                   {COLUMN_COUNTS[name]} AS column_count,
                   count(*) - count(text) AS null_cells,
                   min(TRY_CAST(text AS BIGINT)) FILTER ({is_key}) AS min_key,
                   max(TRY_CAST(text AS BIGINT)) FILTER ({is_key}) AS max_key,
                   coalesce(fsum(TRY_CAST(text AS DOUBLE)) FILTER ({IS_NUMBER} AND NOT {is_key}), 0)
                       AS value_sum
            FROM {unpivot_table(table)}""" for name, table in tables.items())


IS_NUMBER = "type_name IN ('INTEGER', 'BIGINT', 'DOUBLE')"

CALENDAR_FIELDS = """
    day(_date)::INT AS day_of_month,
    month(_date)::INT AS month_num,
    quarter(_date)::INT AS quarter,
    year(_date)::INT AS _year,
    rpad(monthname(_date), 9, ' ') AS month_name,
    rpad(dayname(_date), 9, ' ') AS day_of_week,
    dayofyear(_date)::INT AS day_of_year,
    weekofyear(_date)::INT AS week_of_year,
    (_date - make_date(year(_date), quarter(_date) * 3 - 2, 1) + 1)::INT AS day_of_quarter,
    rpad(dayname(make_date(year(_date), month(_date), 1)), 9, ' ') AS month_start_day,
    rpad(dayname(last_day(_date)), 9, ' ') AS month_end_day,
    day(last_day(_date))::INT AS last_day_of_month,
    (337 + day(last_day(make_date(year(_date), 2, 1))))::INT AS total_days_in_year"""

DAYS = """(
    SELECT (n + 2)::INT AS day_key, DATE '1970-01-01' + n::INT AS _date FROM range(29221) r(n))"""
DIM_DAY = f"""(
    SELECT day_key, _date, {CALENDAR_FIELDS} FROM {DAYS}
    UNION ALL BY NAME SELECT 1 AS day_key, DATE '1000-12-31' AS _date)"""

FROM_HISTORY = warehouse("all_anime", "anime_stats", "anime_scores")
FROM_DELIVERY = warehouse("all_anime_next", "anime_stats_next", "anime_scores_next")
FROM_EXPORTS = warehouse(*map(parsed_records, HEADERS))
COLUMN_COUNTS = dict(zip([*FROM_HISTORY, "dim_day"], (10, 8, 5, 12, 12, 26, 26, 15)))

TITLES = f"(FROM {FROM_HISTORY['all_anime']} WHERE anime_id IS NOT NULL)"
STATS = f"(FROM {FROM_HISTORY['stats']} WHERE anime_id IS NOT NULL)"
SCORES = f"(FROM {FROM_HISTORY['scores']} WHERE anime_id IS NOT NULL)"
