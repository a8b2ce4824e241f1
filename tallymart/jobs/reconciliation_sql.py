"""DuckDB reference query for the outcome of each source record in a refresh."""

from tallymart.jobs.extracts_sql import FROM_EXPORTS, parsed_records

# Per export: the id column, deduplication key, and condition for a record to populate a mart cell.
RULES = {
    "all_anime": ("id", "id", "true"),
    "anime_stats": ("anime_id", "anime_id", "true"),
    "anime_scores": (
        "anime_id",
        "anime_id, score",
        "score BETWEEN 1 AND 10 AND votes IS NOT NULL",
    ),
}

REFRESH_RECONCILIATION = f"""
    WITH report AS (SELECT anime_id FROM {FROM_EXPORTS["anime_stats_and_scores_raw"]})
    """ + " UNION ALL ".join(
    f"""SELECT '{extract}_csv' AS source_table, record_no, title_id AS anime_id, kept_record_no,
               CASE WHEN regexp_full_match(record, ' *') THEN 'blank'
                    WHEN row_no IS NULL THEN 'over_long'
                    WHEN row_no <> kept_record_no THEN 'superseded'
                    WHEN title_id IS NULL THEN 'no_id'
                    WHEN has_cell IS NOT TRUE THEN 'no_cell'
                    WHEN title_id NOT IN (FROM report) THEN 'unmatched'
                    ELSE 'reported' END AS fate
        FROM {extract}_csv LEFT JOIN (
            SELECT row_no, {id_column} AS title_id, {has_cell} AS has_cell,
                   max(row_no) OVER (PARTITION BY {key}) AS kept_record_no
            FROM {parsed_records(extract)}) ON row_no = record_no"""
    for extract, (id_column, key, has_cell) in RULES.items()
)
