-- Comments stored twice removed: smallest id per film, user, time text and content.
SELECT id, nullif(movie_id, '') AS movie_id, rating_stars FROM film_comments
QUALIFY row_number() OVER (PARTITION BY nullif(movie_id, ''), nullif(user_name, ''), nullif(comment_time, ''),
                                        nullif(content, '') ORDER BY id) = 1
