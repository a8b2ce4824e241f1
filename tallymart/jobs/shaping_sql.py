"""DuckDB reference queries for the shaping jobs."""

from tallymart.jobs.extracts_sql import (
    COUNTERS,
    FROM_HISTORY,
    TITLES,
    with_load_date,
    clean_title_rows,
)

RENAME_AND_RECODE = f"""
    SELECT row_no, anime_id,
           CASE status WHEN 'Finished Airing' THEN 'finished'
                       WHEN 'Currently Airing' THEN 'running'
                       WHEN 'Not yet aired' THEN 'upcoming' END AS status,
           t.rating AS audience, score AS rating, airing, aired_from, DATE '2022-06-27' AS load_date
    FROM {clean_title_rows()} t"""

DEDUP_KEEP_FIRST = """
    SELECT * FROM anime_scores QUALIFY row_no = min(row_no) OVER (PARTITION BY anime_id, score)"""

DEDUP_DROP_REPEATED = """
    SELECT * FROM anime_scores QUALIFY count(*) OVER (PARTITION BY anime_id, score) = 1"""

JOIN_MATCHING_NULLS = f"""
    SELECT s.row_no AS stats_row_no, t.anime_id, anime_title, total, t.load_date
    FROM {FROM_HISTORY["all_anime"]} t
    JOIN anime_stats s ON s.anime_id IS NOT DISTINCT FROM t.anime_id"""

BACKFILL_LOAD_DATES = f"""
    SELECT row_no, anime_id, filled AS load_date, filled IS DISTINCT FROM own AS was_filled
    FROM (SELECT row_no, anime_id, load_date AS own,
                 first_value(load_date IGNORE NULLS) OVER (
                     ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS filled
          FROM {with_load_date("anime_scores")})"""

_FILLED_COUNTERS = ", ".join(
    f"if(anime_id IS NULL, {name}, first_value({name} IGNORE NULLS) OVER later) AS {name}"
    for name in COUNTERS.split(", ")
)

BACKFILL_PER_TITLE = f"""
    SELECT row_no, anime_id, {_FILLED_COUNTERS} FROM anime_stats
    WINDOW later AS (
        PARTITION BY anime_id ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

NUMBER_BY_LOAD_DAY = f"""
    SELECT row_no, anime_id, load_date,
           row_number() OVER (ORDER BY load_date NULLS LAST, row_no) AS sequence_no
    FROM {with_load_date("anime_scores")}"""

NUMBER_WITHIN_QUARTER = f"""
    SELECT anime_id, aired_from,
           year(aired_from)::INT AS _year, quarter(aired_from)::INT AS quarter,
           row_number() OVER (
               PARTITION BY year(aired_from), quarter(aired_from) ORDER BY aired_from, anime_id
           ) AS premiere_no
    FROM {TITLES} WHERE aired_from IS NOT NULL"""
