"""DuckDB reference queries for the analytical reports."""

from itertools import combinations

from tallymart.jobs.extracts_sql import COUNTERS, DAYS, SCORES, STATS, TITLES

VOTE_SUMMARY = f"""
    WITH counted AS (
        SELECT anime_id, score, votes,
               sum(votes) OVER (title ORDER BY score) AS running, sum(votes) OVER title AS n,
               sum(score * votes) OVER title / n AS mean
        FROM {SCORES} WHERE score BETWEEN 1 AND 10 AND votes > 0
        WINDOW title AS (PARTITION BY anime_id))
    SELECT s.*, t.score AS listed_score
    FROM (SELECT anime_id, n::BIGINT AS vote_count, mean AS mean_score,
                 sqrt(sum(votes * (score - mean) ** 2) / n) AS score_stddev,
                 min(score) FILTER (2 * running >= n) AS median_score,
                 first(score ORDER BY votes DESC, score) AS mode_score
          FROM counted GROUP BY anime_id, n, mean) s
    LEFT JOIN {TITLES} t USING (anime_id)"""

TOP_TITLES_PER_QUARTER = f"""
    SELECT year(aired_from)::INT AS _year, quarter(aired_from)::INT AS quarter,
           (row_number() OVER (PARTITION BY year(aired_from), quarter(aired_from)
                               ORDER BY score DESC, total DESC NULLS LAST, anime_id))::INT AS place,
           anime_id, anime_title, score, total
    FROM {TITLES} LEFT JOIN {STATS} USING (anime_id)
    WHERE aired_from IS NOT NULL AND score BETWEEN 1 AND 10 QUALIFY place <= 10"""

ENGAGEMENT_CUBE = f"""
    SELECT ['both', 'status', 'rating', 'none'][grouping(status, rating) + 1] AS grouped_by,
           status, rating, count(*) AS title_count, sum(total)::BIGINT AS member_sum,
           sum(completed)::BIGINT AS completed_sum, sum(dropped)::BIGINT AS dropped_sum,
           avg(score) FILTER (score BETWEEN 1 AND 10) AS mean_score,
           dropped_sum / nullif(member_sum, 0) AS drop_rate
    FROM {TITLES} JOIN {STATS} USING (anime_id) GROUP BY CUBE (status, rating)"""

PREMIERES_PER_MONTH = f"""
    SELECT month_start, premiere_count,
           (sum(premiere_count) OVER (ORDER BY month_start ROWS 11 PRECEDING))::BIGINT
               AS trailing_count
    FROM (SELECT date_trunc('month', _date)::DATE AS month_start, count(anime_id) AS premiere_count
          FROM {DAYS} LEFT JOIN {TITLES} ON aired_from = _date GROUP BY 1)
    UNION ALL
    SELECT DATE '1000-12-31', count(*), NULL FROM {TITLES} ANTI JOIN {DAYS} ON aired_from = _date"""

TITLES_ON_AIR_PER_DAY = f"""
    SELECT _date, count(starts) AS on_air_count, count(*) FILTER (starts = _date) AS start_count,
           count(*) FILTER (ends = _date) AS end_count
    FROM {DAYS}
    LEFT JOIN (SELECT aired_from AS starts,
                      coalesce(aired_to, if(airing, DATE '2022-06-27', aired_from)) AS ends
               FROM {TITLES}) ON _date BETWEEN starts AND ends
    GROUP BY _date"""

_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS title_count,
               if(count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1, corr({a}, {b}), NULL)
                   AS correlation
        FROM measured WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(["score", "favorites", *COUNTERS.split(", ")], 2)
)

MEASURE_CORRELATIONS = f"""
    WITH measured AS (
        SELECT score, favorites, {COUNTERS} FROM {TITLES} JOIN {STATS} USING (anime_id))
    {_PAIRS}"""
