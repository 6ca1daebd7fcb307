-- Comment items as typed rows, NULL text as ''.
SELECT seq, coalesce(movie_id, '') AS movie_id, coalesce(user_name, '') AS user_name,
       coalesce(rating_text, '') AS rating_text, coalesce(comment_time, '') AS comment_time,
       coalesce(content, '') AS content
FROM crawl_items WHERE item_type = 'comment'
