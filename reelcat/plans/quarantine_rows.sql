-- Stored film and comment rows that break a rule of the store, with the rule.
WITH f AS (SELECT DISTINCT seq, movie_id, score, votes, year FROM film_records),
c AS (SELECT id, movie_id, comment_time FROM film_comments)
SELECT 'film' AS source, seq AS row_id, 'no_id' AS rule, movie_id FROM f WHERE movie_id = ''
UNION ALL SELECT 'film', seq, 'score', movie_id FROM f WHERE isnan(score) OR score < 0 OR score > 10
UNION ALL SELECT 'film', seq, 'votes', movie_id FROM f WHERE votes < 0
UNION ALL SELECT 'film', seq, 'year', movie_id FROM f WHERE year < 1880 OR year > 2100
UNION ALL SELECT 'comment', id, 'orphan', movie_id FROM c WHERE movie_id NOT IN (SELECT movie_id FROM f WHERE movie_id <> '')
UNION ALL SELECT 'comment', id, 'repeat', movie_id FROM c WHERE id NOT IN (SELECT id FROM {dedup_comments})
UNION ALL SELECT 'comment', id, 'time', movie_id FROM c
WHERE regexp_matches(comment_time, '[^\p{Z}\t-\r\x1c-\x1f\x85]')
    AND comment_time IN (SELECT comment_time FROM {parse_comment_times} WHERE parsed IS NULL)
