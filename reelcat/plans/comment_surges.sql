-- Days on which a film drew more comments than three standard deviations above its 28 days before.
WITH d AS (SELECT movie_id, CAST(comment_time AS DATE) AS day, count(*) AS comments, count(*) FILTER (rating_stars IN (1, 2)) AS low
           FROM {clean_comments} WHERE movie_id IS NOT NULL AND comment_time IS NOT NULL GROUP BY ALL),
s AS (SELECT a.movie_id, a.day, a.comments, a.low, coalesce(sum(b.comments), 0) AS total, coalesce(sum(b.comments * b.comments), 0) AS squares
      FROM d a LEFT JOIN d b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL)
SELECT movie_id, day, comments, low, total / 28 AS usual, sqrt(28 * squares - total * total) / 28 AS spread,
    comments >= 3 AND 28 * comments > total AND (28 * comments - total) * (28 * comments - total) > 9 * (28 * squares - total * total) AS surge
FROM s
