-- Each cleaned comment with its film's title, else the film id.
SELECT c.id, c.movie_id, coalesce(f.title_cn, c.movie_id) AS title
FROM {clean_comments} c LEFT JOIN {clean_movies} f ON f.movie_id = c.movie_id
