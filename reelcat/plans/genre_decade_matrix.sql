-- Film counts by genre and decade, zero-filled.
WITH k AS (
    SELECT unnest(genres) AS genre, year FROM {clean_movies} WHERE genres IS NOT NULL
), kept AS (
    SELECT genre, CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade FROM k
    WHERE year BETWEEN 1880 AND 2100
), c AS (SELECT genre, decade, count(*) AS films FROM kept GROUP BY ALL)
SELECT g.genre, d.decade, coalesce(c.films, 0) AS films
FROM (SELECT DISTINCT genre FROM kept) g CROSS JOIN (SELECT DISTINCT decade FROM kept) d
LEFT JOIN c ON c.genre = g.genre AND c.decade = d.decade
