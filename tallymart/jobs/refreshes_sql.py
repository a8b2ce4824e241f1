"""DuckDB reference queries for the refresh jobs."""

from tallymart.jobs.extracts_sql import (
    COUNTERS,
    DIM_DAY,
    FROM_DELIVERY,
    FROM_EXPORTS,
    FROM_HISTORY,
    IS_NUMBER,
    unpivot_table,
    day,
    profile_tables,
    select_last_per_key,
    parsed_records,
    clean_title_rows,
)

FULL_REFRESH = profile_tables({**FROM_EXPORTS, "dim_day": DIM_DAY})

DATABASE_SERVER_REFRESH = FULL_REFRESH

# The pivot's columns depend on the data, so each row is reduced to a non-null count and a sum.
REFRESH_FROM_ANY_SPEC = f"""
    WITH titles AS (
        SELECT anime_id, 0 AS total,
               list_count([anime_id::VARCHAR, anime_title, rating, aired_from::VARCHAR,
                           if(status IN ('Finished Airing', 'Currently Airing', 'Not yet aired'),
                              status, NULL)]) AS filled
        FROM {select_last_per_key(clean_title_rows(parsed_records("all_anime")), "anime_id", "row_no")}),
    viewers AS (
        SELECT anime_id, coalesce(list_sum([s.total, completed, dropped]), 0) AS total,
               list_count([anime_id, s.total, completed, dropped]) AS filled
        FROM {FROM_EXPORTS["stats"]} s),
    votes AS (
        SELECT *, list_sum([score, percentage]) AS total,
               list_count([anime_id, score, percentage]) AS filled
        FROM {FROM_EXPORTS["scores"]}),
    vote_shares AS (
        SELECT anime_id, sum(percentage) AS total, 1 + count(*) AS filled
        FROM votes WHERE votes.filled = 3 GROUP BY anime_id),
    reception AS (
        SELECT anime_id, v.total + s.total AS total, t.filled + v.filled + s.filled - 2 AS filled
        FROM titles t JOIN viewers v USING (anime_id) JOIN vote_shares s USING (anime_id)),
    found AS (SELECT count(DISTINCT score) FROM votes WHERE filled = 3)
    """ + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, ({n_columns})::INT AS column_count,
               (count(*) * ({n_columns}) - coalesce(sum(filled), 0))::BIGINT AS null_cells,
               min(anime_id) AS min_key, max(anime_id) AS max_key,
               coalesce(sum(total), 0)::DOUBLE AS value_sum
        FROM {table}"""
    for table, n_columns in {
        "titles": "5",
        "viewers": "4",
        "votes": "3",
        "vote_shares": "1 + (FROM found)",
        "reception": "8 + (FROM found)",
    }.items()
)


def _build_gate_metrics_sql(table: str, extract: str, *date_columns: str) -> str:
    bad_date_count = " + ".join(
        f"count({name}) - count({day(name)})" for name in date_columns
    )
    return f"""
        SELECT '{table}' AS table_name, {bad_date_count} AS bad_dates,
               (SELECT count(*) FROM {FROM_HISTORY[table]}) AS rows_before,
               (SELECT count(*) FROM {FROM_DELIVERY[table]}) AS rows_delivered
        FROM {extract}_next"""


STRICT_REFRESH_GATE = f"""
    SELECT table_name, bad_dates, sum(bad_dates) OVER () = 0 AS replaced,
           if(replaced, rows_delivered, rows_before) AS row_count
    FROM ({_build_gate_metrics_sql("all_anime", "all_anime", "aired_from", "aired_to", "load_date")}
          UNION ALL {_build_gate_metrics_sql("stats", "anime_stats", "load_date")}
          UNION ALL {_build_gate_metrics_sql("scores", "anime_scores", "load_date")})"""

_TITLE_ATTRIBUTE_COLUMNS = (
    "anime_title, status, rating, score, favorites, airing, aired_from, aired_to"
)
_REPORT_COLUMNS = f"anime_id, load_date, {_TITLE_ATTRIBUTE_COLUMNS}, {COUNTERS}, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10"

DOCUMENT_TABLES = f"""
    WITH layouts(table_name, names) AS (VALUES
        ('all_anime', 'anime_id, {_TITLE_ATTRIBUTE_COLUMNS}, load_date'),
        ('stats', 'anime_id, {COUNTERS}, load_date'),
        ('scores', 'anime_id, score, votes, percentage, load_date'),
        ('anime_stats_and_scores_raw', '{_REPORT_COLUMNS}'),
        ('anime_stats_and_scores_pct', '{_REPORT_COLUMNS}')),
    targets AS (
        SELECT table_name, unnest(names) AS column_name,
               (generate_subscripts(names, 1) - 1)::INT AS column_no
        FROM (SELECT table_name, [NULL] || string_split(names, ', ') AS names FROM layouts))
    SELECT t.*, nullif(n.note, '') AS description
    FROM targets t
    LEFT JOIN table_notes n
           ON n.table_name = t.table_name AND n.column_name IS NOT DISTINCT FROM t.column_name
    QUALIFY row_number() OVER (PARTITION BY t.table_name, column_no ORDER BY note_no DESC) = 1"""

ANALYZE_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, count(type_name) AS row_count,
               count(type_name) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
               min(TRY_CAST(text AS DOUBLE)) FILTER ({IS_NUMBER}) AS min_number,
               max(TRY_CAST(text AS DOUBLE)) FILTER ({IS_NUMBER}) AS max_number,
               min(TRY_CAST(text AS DATE)) FILTER (type_name = 'DATE') AS min_date,
               max(TRY_CAST(text AS DATE)) FILTER (type_name = 'DATE') AS max_date,
               (max(length(text)) FILTER (type_name = 'VARCHAR'))::INT AS max_length
        FROM (DESCRIBE FROM {table}) LEFT JOIN {unpivot_table(table)} USING (column_name)
        GROUP BY column_name"""
    for name, table in {**FROM_HISTORY, "dim_day": DIM_DAY}.items()
    if not name.startswith("anime_votes")
)
