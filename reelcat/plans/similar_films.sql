-- For each film the ten others that most of the same users like (4 or 5 stars in their latest rated comment).
WITH latest AS (SELECT user_name, movie_id, arg_max(rating_stars, id) AS stars FROM {clean_comments}
                WHERE rating_stars > 0 AND user_name IS NOT NULL AND movie_id IN (SELECT movie_id FROM {clean_movies}) GROUP BY ALL),
likes AS (SELECT user_name, movie_id FROM latest WHERE stars IN (4, 5)),
n AS (SELECT movie_id, count(*) AS users FROM likes GROUP BY ALL),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS shared FROM likes a JOIN likes b ON a.user_name = b.user_name AND a.movie_id <> b.movie_id
          GROUP BY ALL HAVING count(*) >= 2),
scored AS (SELECT pairs.*, shared / (a.users + b.users - shared) AS similarity
           FROM pairs JOIN n a ON a.movie_id = pairs.movie_id JOIN n b ON b.movie_id = similar_id),
best AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, shared DESC, similar_id) AS INTEGER) AS position
         FROM scored QUALIFY position <= 10)
SELECT best.movie_id, position, similar_id, title_cn AS title, shared, similarity
FROM best LEFT JOIN {clean_movies} f ON f.movie_id = similar_id
