-- Sorted distinct genres and in-range decades offered as search filters.
WITH v AS (
    SELECT DISTINCT 'genre' AS facet, unnest(genres) AS value FROM {clean_movies} WHERE genres IS NOT NULL
    UNION
    SELECT DISTINCT 'decade', CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's'
    FROM {clean_movies} WHERE year IS NOT NULL AND year <> 0 AND year BETWEEN 1880 AND 2100
)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS ordinal, value FROM v
