-- Top ten plausible films by composite score.
WITH v AS (
    SELECT movie_id, coalesce(title_cn, '') AS title_cn, score, votes FROM {clean_movies}
    WHERE votes IS NOT NULL AND votes >= 0 AND score IS NOT NULL AND score BETWEEN 0 AND 10
), s AS (
    SELECT min(score) AS lo, max(score) AS hi, min(ln(1 + votes)) AS llo, max(ln(1 + votes)) AS lhi FROM v
), comp AS (
    SELECT movie_id, title_cn, score, votes,
        0.65 * CASE WHEN hi = lo THEN 1.0 ELSE (score - lo) / (hi - lo) END
        + 0.35 * CASE WHEN lhi = llo THEN 1.0 ELSE (ln(1 + votes) - llo) / (lhi - llo) END AS composite_score
    FROM v, s
), q AS (
    SELECT round(avg(score), 9) AS mean_score, median(votes) AS median_votes, max(votes) AS max_votes FROM v
)
SELECT CAST(row_number() OVER (ORDER BY composite_score DESC, movie_id) AS INTEGER) AS position, movie_id, title_cn, score, votes, composite_score FROM comp ORDER BY composite_score DESC, movie_id LIMIT 10
