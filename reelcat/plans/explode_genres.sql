-- One row per film and genre, 1-based ordinal.
SELECT movie_id, CAST(generate_subscripts(genres, 1) AS INTEGER) AS ordinal, unnest(genres) AS genre
FROM {clean_movies} WHERE genres IS NOT NULL
