-- One row per comment nested in a film item.
WITH u AS (
    SELECT seq, movie_id, unnest(comments) AS c, generate_subscripts(comments, 1) AS position
    FROM crawl_items WHERE item_type = 'movie' AND comments IS NOT NULL
)
SELECT seq, CAST(position AS INTEGER) AS position, movie_id, c.user AS user_name, CAST(c.rating AS VARCHAR) AS rating_text,
       c.time AS comment_time, c.content AS content
FROM u
