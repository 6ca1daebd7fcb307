-- Exactly empty texts become NULL.
SELECT nullif(movie_id, '') AS movie_id, nullif(title_cn, '') AS title_cn, nullif(people_info, '') AS people_info,
       nullif(genres, '') AS genres, nullif(runtime, '') AS runtime, nullif(summary, '') AS summary,
       nullif(directors, '') AS directors, nullif(poster_url, '') AS poster_url, seq
FROM film_records
