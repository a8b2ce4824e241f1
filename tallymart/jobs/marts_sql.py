"""DuckDB reference queries for the histograms and marts."""

from tallymart.jobs.extracts_sql import (
    FROM_HISTORY,
    with_load_date,
    select_last_per_key,
    build_mart_sql,
    clean_title_rows,
)

HISTOGRAM_COUNTS = f"SELECT * FROM {FROM_HISTORY['anime_votes_raw']}"

HISTOGRAM_PERCENT = f"SELECT * FROM {FROM_HISTORY['anime_votes_pct']}"

MART_COUNTS = f"SELECT * FROM {FROM_HISTORY['anime_stats_and_scores_raw']}"

MART_PERCENT = f"SELECT * FROM {FROM_HISTORY['anime_stats_and_scores_pct']}"

MART_WITHOUT_DEDUP = "SELECT * FROM " + build_mart_sql(
    clean_title_rows(),
    with_load_date("anime_stats"),
    with_load_date("anime_scores"),
    "votes",
)


def _select_latest_as_of_march_end(relation: str, key: str) -> str:
    rows_through_cutoff = f"(FROM {relation} WHERE load_date <= DATE '2022-03-31')"
    return select_last_per_key(rows_through_cutoff, key, "load_date DESC, row_no DESC")


MART_AS_OF_DAY = "SELECT * FROM " + build_mart_sql(
    _select_latest_as_of_march_end(clean_title_rows(), "anime_id"),
    _select_latest_as_of_march_end(with_load_date("anime_stats"), "anime_id"),
    _select_latest_as_of_march_end(with_load_date("anime_scores"), "anime_id, score"),
    "votes",
)

PIVOT_FOUND_LABELS = """
    WITH means AS (
        SELECT anime_id, score, avg(votes) AS mean_votes FROM anime_scores
        WHERE anime_id IS NOT NULL AND score IS NOT NULL AND votes IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT anime_id, unnest((SELECT list(DISTINCT score) FROM means)) AS score
        FROM (SELECT DISTINCT anime_id FROM means))
    SELECT anime_id, score::VARCHAR AS label,
           (dense_rank() OVER (ORDER BY score))::INT AS label_no, mean_votes
    FROM grid LEFT JOIN means USING (anime_id, score)"""
