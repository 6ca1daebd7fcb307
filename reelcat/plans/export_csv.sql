-- Cleaned film rows as exported to CSV, lists joined with commas.
SELECT movie_id, rank, title_cn, score, votes, year, runtime, array_to_string(genres, ',') AS genres,
       array_to_string(directors, ',') AS directors, array_to_string(writers, ',') AS writers,
       array_to_string(actors, ',') AS actors, country, poster_path
FROM {clean_movies}
