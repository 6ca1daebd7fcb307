-- What each weekly refresh (Sundays, 03:00 UTC) changed in the film table.
WITH i AS (
    SELECT *, CAST(CAST(TIMESTAMP '1970-01-04 03:00:00' AS DATE) + 7 * CAST(ceil((epoch_us(captured_at) - 270000000000) / 604800000000) AS INTEGER) AS DATE) AS run_day
    FROM crawl_items WHERE item_type = 'movie' AND movie_id <> '' AND rank IS NOT NULL
), m AS (SELECT *, max(seq) OVER (PARTITION BY movie_id ORDER BY run_day) AS stored FROM i),
s AS (SELECT DISTINCT run_day, movie_id, stored FROM m),
k AS (SELECT * FROM s QUALIFY stored IS DISTINCT FROM lag(stored) OVER (PARTITION BY movie_id ORDER BY run_day)),
v AS (SELECT k.run_day, i.* EXCLUDE (run_day) FROM k JOIN i ON i.seq = k.stored)
SELECT run_day, movie_id, CASE WHEN lag(seq) OVER w IS NULL THEN 'new' ELSE 'updated' END AS change, seq,
    rank, lag(rank) OVER w AS previous_rank, score, lag(score) OVER w AS previous_score, votes, lag(votes) OVER w AS previous_votes
FROM v WINDOW w AS (PARTITION BY movie_id ORDER BY run_day)
