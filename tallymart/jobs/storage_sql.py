"""DuckDB reference queries for the data read back by the storage jobs."""

from tallymart.jobs.extracts_sql import FROM_HISTORY, with_load_date

PUBLISH_TO_DATABASE = f"SELECT * FROM {FROM_HISTORY['all_anime']}"

SORTED_CSV_EXPORT = f"""
    SELECT row_number() OVER (ORDER BY aired_from NULLS LAST, anime_id NULLS LAST) AS export_no, *
    FROM {FROM_HISTORY["all_anime"]}"""

CLUSTERED_DATE_LOOKUP = f"""
    SELECT * FROM {with_load_date("anime_scores")}
    WHERE load_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'"""

TABLE_REPLACE = f"SELECT row_no, anime_id, total, load_date FROM {with_load_date('anime_stats_next')}"

APPEND_NAMED_COLUMNS = """
    SELECT 'base' AS origin, row_no, anime_id, watching, total FROM anime_stats
    UNION ALL BY NAME SELECT 'next' AS origin, total, anime_id, row_no FROM anime_stats_next
    UNION ALL BY NAME SELECT 'unknown' AS origin, 0 AS row_no"""

SQL_STEPS = """
    SELECT origin, score, count(*) AS row_count, sum(votes)::BIGINT AS vote_sum, 3 AS failed_step
    FROM (SELECT 'base' AS origin, * FROM anime_scores
          UNION ALL SELECT 'next', * FROM anime_scores_next)
    GROUP BY origin, score"""
