-- First arrival of each film id.
SELECT movie_id, seq, votes, score, title_cn FROM film_records
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq) = 1
