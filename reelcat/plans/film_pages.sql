-- One document per film: facts, poster, rating counts, keywords and similar films.
WITH c AS (SELECT movie_id, count(*) AS comments, [count(*) FILTER (rating_stars = 0), count(*) FILTER (rating_stars = 1), count(*) FILTER (rating_stars = 2),
           count(*) FILTER (rating_stars = 3), count(*) FILTER (rating_stars = 4), count(*) FILTER (rating_stars = 5)] AS stars FROM {clean_comments} GROUP BY movie_id),
k AS (SELECT movie_id, list(term ORDER BY position) AS keywords FROM {film_keywords} GROUP BY movie_id),
s AS (SELECT movie_id, list(similar_id ORDER BY position) AS similar_ids FROM {similar_films} GROUP BY movie_id)
SELECT f.movie_id, title_cn AS title, rank, score, votes, year, genres, summary, path AS poster, coalesce(comments, 0) AS comments,
    coalesce(stars, [0, 0, 0, 0, 0, 0]) AS stars, coalesce(keywords, []) AS keywords, coalesce(similar_ids, []) AS "similar"
FROM {clean_movies} f LEFT JOIN {resolve_posters} p ON p.movie_id = f.movie_id LEFT JOIN c ON c.movie_id = f.movie_id
LEFT JOIN k ON k.movie_id = f.movie_id LEFT JOIN s ON s.movie_id = f.movie_id
