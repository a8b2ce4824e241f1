"""DuckDB reference queries for the final state of the streaming tables."""

from tallymart.jobs.extracts_sql import (
    COUNTERS,
    FROM_HISTORY,
    TITLES,
    with_load_date,
    parsed_records,
)

STREAM_CSV_INGEST = (
    f"SELECT * EXCLUDE (row_no) FROM {with_load_date(parsed_records('anime_scores'))}"
)

STREAM_DROP_RESENT_ROWS = (
    f"SELECT DISTINCT * FROM {with_load_date('anime_scores_next')}"
)

STREAM_CURRENT_STATS = f"""
    SELECT anime_id, {COUNTERS}, load_date, row_no, count(*) OVER title AS poll_count
    FROM {with_load_date("anime_stats")}
    WINDOW title AS (PARTITION BY anime_id) QUALIFY row_no = max(row_no) OVER title"""

STREAM_WEEKLY_ACTIVITY = f"""
    SELECT s.load_date - (isodow(s.load_date) - 1)::INT AS week_start, rating,
           count(*) AS poll_count, avg(watching) AS mean_watching, max(total) AS max_total
    FROM {with_load_date("anime_stats")} s LEFT JOIN {TITLES} t USING (anime_id)
    WHERE s.load_date IS NOT NULL GROUP BY 1, 2"""

STREAM_MART_PERCENT = f"SELECT * FROM {FROM_HISTORY['anime_stats_and_scores_pct']}"
