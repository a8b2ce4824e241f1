"""DuckDB queries for the corpus jobs that can be fully expressed in SQL."""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), widespread AS (
    SELECT line, true AS removed FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY line HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, count(removed) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text
    FROM lines LEFT JOIN widespread USING (line) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_removed_lines, 0) AS n_removed_lines, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n : n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
