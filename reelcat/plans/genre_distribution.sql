-- The ten most frequent genres.
WITH g AS (SELECT unnest(genres) AS genre FROM {clean_movies} WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS films FROM g GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY films DESC, genre) AS INTEGER) AS position, genre, films
FROM c ORDER BY films DESC, genre LIMIT 10
