-- Decade label of each film year and whether heatmaps accept it.
SELECT movie_id, year, CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' AS decade,
       year BETWEEN 1880 AND 2100 AS in_range
FROM {clean_movies} WHERE year IS NOT NULL AND year <> 0
