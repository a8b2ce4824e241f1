"""DuckDB reference queries for the ingest jobs."""

from tallymart.jobs.extracts_sql import (
    FROM_EXPORTS,
    HEADERS,
    NUMBER_PATTERNS,
    NUMBER_TYPES,
    parsed_records,
    split_records,
)

LOAD_TITLES = f"SELECT * FROM {FROM_EXPORTS['all_anime']}"

LOAD_STATS = f"SELECT * FROM {FROM_EXPORTS['stats']}"

LOAD_SCORES = f"SELECT * FROM {FROM_EXPORTS['scores']}"

CSV_INFER_TYPES = " UNION ALL ".join(
    f"""SELECT '{extract}_csv' AS source_table, column_name, column_no::INT AS column_no,
               count(value) AS present_count, count(record_no) - count(value) AS missing_count,
               CASE WHEN count(value) = 0 THEN 'double'
                    WHEN count(value) = count(TRY_CAST(value AS BIGINT))
                         AND bool_and(regexp_full_match(value, {NUMBER_PATTERNS["BIGINT"]}))
                         THEN 'bigint'
                    WHEN bool_and(regexp_full_match(value, {NUMBER_PATTERNS["DOUBLE"]}))
                         THEN 'double'
                    ELSE 'string' END AS inferred_type
        FROM unnest({header.split()}) WITH ORDINALITY AS header(column_name, column_no)
        LEFT JOIN (
            SELECT record_no, unnest(fields) AS value,
                   unnest(range({len(header.split())})) + 1 AS column_no
            FROM {split_records(extract)} WHERE len(fields) <= {len(header.split())}
        ) USING (column_no)
        GROUP BY column_name, column_no"""
    for extract, header in HEADERS.items()
)

CSV_BAD_RECORDS = " UNION ALL ".join(
    f"""SELECT '{extract}_csv' AS source_table, record_no, record, len(fields)::INT AS field_count,
               if(len(fields) > {len(header.split())}, 'skipped', 'padded') AS handling
        FROM {split_records(extract)} WHERE len(fields) <> {len(header.split())}"""
    for extract, header in HEADERS.items()
)

CSV_MULTI_INGEST = (
    " UNION ALL ".join(
        f"""SELECT '{extract}_csv' AS source_name, {source_no} AS source_no, true AS was_found,
                   {len(header.split())} AS column_count,
                   count(*) FILTER (len(fields) <= {len(header.split())}) AS row_count,
                   count(*) FILTER (len(fields) > {len(header.split())}) AS skipped_count
            FROM {split_records(extract)}"""
        for source_no, (extract, header) in zip((1, 3, 4), HEADERS.items())
    )
    + " UNION ALL SELECT 'anime_reviews_csv', 2, false, NULL, NULL, NULL"
)

CSV_UNREADABLE_NUMBERS = " UNION ALL ".join(
    f"""SELECT '{extract}_csv' AS source_table, '{name}' AS column_name,
               fields[{column_no}] AS raw_value, count(*) AS row_count,
               min(record_no) AS first_record_no
        FROM {split_records(extract)} JOIN {parsed_records(extract)} ON row_no = record_no
        WHERE raw_value IS NOT NULL AND {name} IS NULL GROUP BY raw_value"""
    for extract, header in HEADERS.items()
    for column_no, name in enumerate(header.split(), start=1)
    if name in NUMBER_TYPES[extract]
)

CSV_LINE_BREAKS = " UNION ALL ".join(
    rf"""SELECT '{extract}_csv' AS source_table, count(*) AS record_count,
               count(*) FILTER (regexp_matches(record, '[\r\n]')) AS multiline_count,
               max(len(regexp_split_to_array(record, '\r\n|\r|\n')))::INT AS max_lines,
               count(*) FILTER (regexp_full_match(record, '[\x00- ]*[\x00-\x1f][\x00- ]*'))
                   AS control_only_count
        FROM {extract}_csv""" for extract in HEADERS
)
