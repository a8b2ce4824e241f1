"""DuckDB reference queries for the history jobs."""

from tallymart.jobs.extracts_sql import (
    COUNTERS,
    with_load_date,
    select_last_per_key,
    clean_title_rows,
)


def _select_latest_per_day(relation: str, condition: str = "true") -> str:
    valid_rows = f"(FROM {relation} WHERE anime_id IS NOT NULL AND load_date IS NOT NULL AND {condition})"
    return select_last_per_key(valid_rows, "anime_id, load_date")


_BY_DAY = "WINDOW by_day AS (PARTITION BY anime_id ORDER BY load_date)"
_DAILY_STATS = _select_latest_per_day(
    with_load_date("(SELECT *, row_no AS stats_row_no FROM anime_stats)")
)

TITLE_HISTORY = f"""
    SELECT anime_id, (row_number() OVER by_day)::INT AS version_no, anime_title, status, rating,
           load_date AS valid_from, lead(load_date) OVER by_day AS valid_to
    FROM (SELECT * FROM {_select_latest_per_day(clean_title_rows())} {_BY_DAY}
          QUALIFY row_number() OVER by_day = 1
               OR anime_title IS DISTINCT FROM lag(anime_title) OVER by_day
               OR status IS DISTINCT FROM lag(status) OVER by_day
               OR rating IS DISTINCT FROM lag(rating) OVER by_day)
    {_BY_DAY}"""

AUDIENCE_GROWTH = f"""
    SELECT anime_id, load_date, total, lag(load_date) OVER by_day AS previous_date,
           total - lag(total) OVER by_day AS total_change,
           total_change / (load_date - previous_date) AS change_per_day
    FROM {_select_latest_per_day(with_load_date("anime_stats"), "total IS NOT NULL")} {_BY_DAY}"""

MONTH_END_SNAPSHOTS = f"""
    SELECT m.anime_id, month_end, load_date, {COUNTERS}
    FROM (SELECT anime_id, last_day(make_date(2022, unnest(range(1, 7)), 1)) AS month_end
          FROM (SELECT DISTINCT anime_id FROM anime_stats)) m
    ASOF JOIN {_DAILY_STATS} s ON s.anime_id = m.anime_id AND s.load_date <= m.month_end"""

VOTES_WITH_STATS_AS_OF = f"""
    SELECT v.row_no, v.anime_id, score, votes, v.load_date,
           stats_row_no, s.load_date AS stats_date, total
    FROM {with_load_date("anime_scores")} v
    ASOF LEFT JOIN {_DAILY_STATS} s ON s.anime_id = v.anime_id AND s.load_date <= v.load_date"""
