-- The first twelve stored comments of each film.
SELECT movie_id, CAST(rank AS INTEGER) AS rank, id FROM (
    SELECT movie_id, id, row_number() OVER (PARTITION BY movie_id ORDER BY id) AS rank FROM film_comments
) WHERE rank <= 12
