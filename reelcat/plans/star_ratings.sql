-- Star count and word label from each stored rating text.
WITH t AS (SELECT id, regexp_replace(rating_text, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS t FROM film_comments),
s AS (SELECT id, CASE WHEN regexp_matches(t, '^[0-5]$') THEN CAST(t AS INTEGER) WHEN t = '力荐' THEN 5
    WHEN t = '推荐' THEN 4 WHEN t = '还行' THEN 3 WHEN t = '较差' THEN 2 WHEN t = '很差' THEN 1 ELSE 0 END AS stars FROM t)
SELECT id, stars, CASE stars WHEN 5 THEN '力荐' WHEN 4 THEN '推荐' WHEN 3 THEN '还行' WHEN 2 THEN '较差'
    WHEN 1 THEN '很差' ELSE '未评分' END AS label FROM s
