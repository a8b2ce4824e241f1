"""DuckDB reference queries for the data quality checks."""

from tallymart.jobs.extracts_sql import COUNTERS, FROM_HISTORY, SCORES, TITLES, day

_ALL_ROWS = """(
    SELECT 'all_anime' AS source_table, row_no, id AS anime_id, load_date FROM all_anime
    UNION ALL SELECT 'anime_stats', row_no, anime_id, load_date FROM anime_stats
    UNION ALL SELECT 'anime_scores', row_no, anime_id, load_date FROM anime_scores)"""

PRIMARY_KEY_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, t.{id_column} AS anime_id, {score_expr}::BIGINT AS score,
               {has_null} AS has_null, count(*) AS row_count,
               count(DISTINCT row(*COLUMNS(* EXCLUDE (row_no)))) AS version_count,
               max(row_no) AS last_row_no
        FROM {table} t GROUP BY 2, 3, 4 HAVING row_count > 1 OR has_null"""
    for table, id_column, score_expr, has_null in (
        ("all_anime", "id", "NULL", "id IS NULL"),
        ("anime_stats", "anime_id", "NULL", "anime_id IS NULL"),
        ("anime_scores", "anime_id", "t.score", "anime_id IS NULL OR t.score IS NULL"),
    )
)

VALUES_LOST_IN_CLEANING = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS raw_value,
               count(*) AS row_count, min(row_no) AS first_row_no
        FROM {table} WHERE {column} IS NOT NULL AND {is_unparseable} GROUP BY {column}"""
    for table, column, is_unparseable in (
        ("all_anime", "airing", "airing NOT IN ('t', 'f')"),
        ("all_anime", "aired_from", f"{day('aired_from')} IS NULL"),
        ("all_anime", "aired_to", f"{day('aired_to')} IS NULL"),
        ("all_anime", "load_date", f"{day('load_date')} IS NULL"),
        ("anime_stats", "load_date", f"{day('load_date')} IS NULL"),
        ("anime_scores", "load_date", f"{day('load_date')} IS NULL"),
    )
)

VALIDATE_TITLES = " UNION ALL ".join(
    f"SELECT row_no, '{rule}' AS rule_name, id AS anime_id FROM all_anime WHERE {is_violated}"
    for rule, is_violated in {
        "missing_id": "id IS NULL",
        "unknown_status": "status NOT IN ('Finished Airing', 'Currently Airing', 'Not yet aired')",
        "unknown_rating": """rating NOT IN (
            'G - All Ages', 'PG - Children', 'PG-13 - Teens 13 or older',
            'R - 17+ (violence & profanity)', 'R+ - Mild Nudity', 'Rx - Hentai')""",
        "score_range": "score < 1 OR score > 10",
        "negative_favorites": "favorites < 0",
        "ends_before_start": f"{day('aired_to')} < {day('aired_from')}",
        "airing_mismatch": """airing = 't' AND status <> 'Currently Airing'
            OR airing = 'f' AND status = 'Currently Airing'""",
    }.items()
)

STATS_TOTAL_CHECK = f"""
    SELECT row_no, anime_id, total,
           watching + completed + on_hold + dropped + plan_to_watch AS list_sum,
           CASE WHEN list_sum IS NULL OR total IS NULL THEN 'incomplete'
                WHEN least({COUNTERS}) < 0 THEN 'negative'
                WHEN list_sum <> total THEN 'mismatch' END AS problem
    FROM anime_stats WHERE problem IS NOT NULL"""

RECOMPUTE_PERCENTAGES = f"""
    SELECT anime_id, score, votes, percentage,
           (sum(votes) OVER (PARTITION BY anime_id))::BIGINT AS title_votes,
           100 * votes::DOUBLE / nullif(title_votes, 0) AS implied_percentage
    FROM {SCORES} WHERE score BETWEEN 1 AND 10 AND votes >= 0"""

JOIN_COVERAGE = f"""
    SELECT anime_id,
           count(*) FILTER (source_table = 'all_anime') AS title_rows,
           count(*) FILTER (source_table = 'anime_stats') AS stats_rows,
           count(*) FILTER (source_table = 'anime_scores') AS score_rows,
           anime_id IN (SELECT anime_id FROM {FROM_HISTORY["anime_stats_and_scores_raw"]})
               AS in_count_mart,
           anime_id IN (SELECT anime_id FROM {FROM_HISTORY["anime_stats_and_scores_pct"]})
               AS in_percent_mart
    FROM {_ALL_ROWS} WHERE anime_id IS NOT NULL GROUP BY anime_id"""

DAILY_LOAD_REPORT = f"""
    WITH delays AS (
        SELECT *,
               max(load_date) OVER (PARTITION BY source_table ORDER BY row_no) - load_date AS delay
        FROM (SELECT * REPLACE ({day("load_date")} AS load_date) FROM {_ALL_ROWS})),
    every_day AS (
        SELECT source_table,
               min(load_date) + unnest(range(max(load_date) - min(load_date) + 1))::INT AS load_date
        FROM delays GROUP BY source_table)
    SELECT source_table, load_date, count(row_no) AS row_count,
           count(DISTINCT anime_id) AS title_count, count(*) FILTER (delay > 0) AS late_count,
           coalesce(max(delay), 0)::INT AS max_delay_days
    FROM (FROM delays UNION ALL BY NAME FROM every_day) GROUP BY source_table, load_date"""

SAME_NAME_TITLES = rf"""
    SELECT anime_id, anime_title,
           min(anime_id) OVER same AS first_id, count(*) OVER same AS group_size
    FROM (SELECT *, trim(regexp_replace(lower(anime_title), '[ \t\r\n]+', ' ', 'g'), ' ') AS name
          FROM {TITLES})
    WHERE name <> '' WINDOW same AS (PARTITION BY name) QUALIFY group_size > 1"""
