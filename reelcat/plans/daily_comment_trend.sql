-- Comments per calendar day.
SELECT CAST(comment_time AS DATE) AS day, count(*) AS comments
FROM {clean_comments} WHERE comment_time IS NOT NULL GROUP BY 1
