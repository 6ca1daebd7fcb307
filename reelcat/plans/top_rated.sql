-- The ten best-scored films of the whole cleaned table.
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, votes DESC NULLS LAST, movie_id) AS INTEGER) AS position,
       movie_id, title_cn, score, votes
FROM {clean_movies}
ORDER BY score DESC NULLS LAST, votes DESC NULLS LAST, movie_id LIMIT 10
