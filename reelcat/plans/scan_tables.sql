-- Row counts of the stored film and comment tables.
SELECT (SELECT count(*) FROM film_records) AS films, (SELECT count(*) FROM film_comments) AS comments
