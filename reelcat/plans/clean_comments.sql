-- Cleaned comments: '' to NULL, one row per (film, user, time text, content)
-- with the smallest id, times parsed row by row.
WITH blanked AS (
    SELECT id, nullif(movie_id, '') AS movie_id, nullif(user_name, '') AS user_name,
           nullif(rating_text, '') AS rating_text, nullif(comment_time, '') AS comment_time,
           nullif(content, '') AS content, rating_stars
    FROM film_comments
), firsts AS (
    SELECT * FROM blanked
    QUALIFY row_number() OVER (PARTITION BY movie_id, user_name, comment_time, content ORDER BY id) = 1
), trimmed AS (
    SELECT *, regexp_replace(comment_time, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS t
    FROM firsts
)
SELECT id, movie_id, user_name, rating_text,
    CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
         THEN TRY_CAST(t AS TIMESTAMP) END AS comment_time,
    content, rating_stars
FROM trimmed
