-- Film items with their lists joined by commas.
SELECT seq, movie_id, title_cn, array_to_string(genres, ',') AS genres, array_to_string(directors, ',') AS directors,
       array_to_string(actors, ',') AS actors
FROM crawl_items WHERE item_type = 'movie'
