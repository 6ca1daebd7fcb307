-- The ten director keys with most films.
WITH d AS (
    SELECT CASE WHEN people_info IS NULL OR strpos(people_info, '导演:') = 0 THEN '未知' ELSE coalesce(nullif(regexp_replace(split_part(split_part(substr(people_info, strpos(people_info, '导演:') + 3), '主演:', 1), '  ', 1), '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), '未知') END AS director
    FROM {clean_movies}
), c AS (SELECT director, count(*) AS films FROM d GROUP BY director)
SELECT CAST(row_number() OVER (ORDER BY films DESC, director) AS INTEGER) AS position, director, films
FROM c ORDER BY films DESC, director LIMIT 10
