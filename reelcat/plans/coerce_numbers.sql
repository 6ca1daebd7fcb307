-- Numbers with NaN and infinities as NULL; integers truncated toward zero.
SELECT seq, rank, CASE WHEN isnan(score) OR isinf(score) THEN NULL ELSE score END AS score, votes, year,
       CASE WHEN isnan(imdb_rating) OR isinf(imdb_rating) THEN NULL ELSE imdb_rating END AS imdb_rating
FROM film_records
