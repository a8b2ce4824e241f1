"""DuckDB reference queries for the tables after a delivery is merged."""

from tallymart.jobs.extracts_sql import (
    FROM_DELIVERY,
    TITLES,
    with_load_date,
    select_last_per_key,
    clean_title_rows,
    warehouse,
)


def _union_with_delivery(extract: str) -> str:
    """Return SQL to union an extract's history and next delivery, numbering delivery rows last."""
    return f"""(
        SELECT * REPLACE (row_number() OVER (ORDER BY origin, row_no) AS row_no)
        FROM (SELECT *, 'base' AS origin FROM {extract}
              UNION ALL SELECT *, 'next' FROM {extract}_next))"""


UPSERT_TITLES = f"""
    SELECT *,
           CASE WHEN NOT EXISTS (FROM all_anime_next WHERE id IS NOT DISTINCT FROM t.anime_id)
                THEN 'kept'
                WHEN NOT EXISTS (FROM all_anime WHERE id IS NOT DISTINCT FROM t.anime_id)
                THEN 'inserted' ELSE 'replaced' END AS outcome
    FROM {select_last_per_key(clean_title_rows(_union_with_delivery("all_anime")), "anime_id")} t"""

_ALL_STATS = with_load_date(_union_with_delivery("anime_stats"))

UPSERT_NEWEST_STATS = f"""
    SELECT * FROM {select_last_per_key(_ALL_STATS, "anime_id", "load_date DESC NULLS LAST, row_no DESC")}
    WHERE anime_id IS NOT NULL"""

MERGE_DAILY_STATS = f"""
    SELECT * EXCLUDE (origin) FROM {select_last_per_key(_ALL_STATS, "anime_id, load_date")}
    WHERE anime_id IS NOT NULL AND load_date IS NOT NULL"""

AFTER_DELIVERY = warehouse(
    *map(_union_with_delivery, ("all_anime", "anime_stats", "anime_scores"))
)

INCREMENTAL_MART_REFRESH = (
    f"SELECT * FROM {AFTER_DELIVERY['anime_stats_and_scores_raw']}"
)

_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM t.{name} THEN '{name.removeprefix('anime_')}' END"
    for name in "anime_title status rating score favorites airing aired_from aired_to".split()
)

DELIVERY_DIFF = f"""
    SELECT anime_id, change_kind, if(change_kind = 'changed', changes, NULL) AS changed_columns
    FROM (SELECT n.anime_id, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS changes,
                 CASE WHEN t.anime_id IS NULL THEN 'new'
                      WHEN changes = '' THEN 'same' ELSE 'changed' END AS change_kind
          FROM {FROM_DELIVERY["all_anime"]} n LEFT JOIN {TITLES} t ON t.anime_id = n.anime_id
          WHERE n.anime_id IS NOT NULL)"""
