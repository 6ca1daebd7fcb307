-- Comment rows of the crawl: each comment item with a film id (position 0, its
-- rating read from the digit or word) and each comment nested in a film item.
WITH own AS (
    SELECT seq, 0 AS position, movie_id, user_name, rating_text,
           regexp_replace(rating_text, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS t,
           comment_time, content
    FROM crawl_items WHERE item_type = 'comment' AND movie_id <> ''
),
nested AS (
    SELECT seq, movie_id, unnest(comments) AS c, generate_subscripts(comments, 1) AS position
    FROM crawl_items WHERE item_type = 'movie' AND comments IS NOT NULL
)
SELECT seq, CAST(position AS INTEGER) AS position, movie_id, user_name, rating_text,
       CAST(CASE WHEN regexp_matches(t, '^[0-5]$') THEN CAST(t AS INTEGER) WHEN t = '力荐' THEN 5
            WHEN t = '推荐' THEN 4 WHEN t = '还行' THEN 3 WHEN t = '较差' THEN 2 WHEN t = '很差' THEN 1
            WHEN t = '未评分' THEN 0 END AS INTEGER) AS rating_stars,
       comment_time, content
FROM own
UNION ALL
SELECT seq, CAST(position AS INTEGER) AS position, movie_id, c.user AS user_name,
       CAST(c.rating AS VARCHAR) AS rating_text, CAST(c.rating AS INTEGER) AS rating_stars,
       c.time AS comment_time, c.content AS content
FROM nested
