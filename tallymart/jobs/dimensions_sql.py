"""DuckDB reference queries for the star schema tables."""

from tallymart.jobs.extracts_sql import (
    CALENDAR_FIELDS,
    COUNTERS,
    DAYS,
    DIM_DAY,
    FROM_DELIVERY,
    TITLES,
    with_load_date,
    clean_title_rows,
)

PREMIERE_CALENDAR_FIELDS = f"""
    SELECT row_no, _date, {CALENDAR_FIELDS}
    FROM (SELECT row_no, aired_from AS _date FROM {clean_title_rows()})"""


def _titles_per_day_key(date_column: str) -> str:
    return f"""(SELECT coalesce(day_key, 1) AS day_key, count(*) AS titles
                FROM {TITLES} LEFT JOIN {DAYS} ON _date = {date_column} GROUP BY 1)"""


CALENDAR_ACTIVITY = f"""
    SELECT d.*, coalesce(p.titles, 0) AS premiere_count, coalesce(f.titles, 0) AS finale_count
    FROM {DIM_DAY} d
    LEFT JOIN {_titles_per_day_key("aired_from")} p USING (day_key)
    LEFT JOIN {_titles_per_day_key("aired_to")} f USING (day_key)"""

TITLE_DIMENSION = f"""
    SELECT 1 + row_number() OVER (ORDER BY known.anime_id IS NULL, anime_id) AS title_key, anime_id,
           if(delivered.anime_id IS NULL, known.anime_title, delivered.anime_title) AS anime_title
    FROM {TITLES} known FULL JOIN {FROM_DELIVERY["all_anime"]} delivered USING (anime_id)
    WHERE anime_id IS NOT NULL
    UNION ALL SELECT 1, NULL, NULL"""

STATS_FACT_TABLE = f"""
    SELECT row_no, coalesce(title_key, 1) AS title_key,
           coalesce(loaded.day_key, 1) AS load_day_key,
           coalesce(premiere.day_key, 1) AS premiere_day_key, {COUNTERS}
    FROM {with_load_date("anime_stats")} s
    LEFT JOIN (SELECT anime_id, aired_from, 1 + row_number() OVER (ORDER BY anime_id) AS title_key
               FROM {TITLES}) t USING (anime_id)
    LEFT JOIN {DAYS} loaded ON loaded._date = s.load_date
    LEFT JOIN {DAYS} premiere ON premiere._date = t.aired_from"""
