-- Director names of each distinct credit line: the text between the first
-- '导演:' and '主演:', ellipses removed, split on '/', normalised, blanks
-- dropped, at most eight.
WITH lines AS (SELECT DISTINCT people_info FROM film_records WHERE people_info IS NOT NULL),
d AS (
    SELECT people_info,
        CASE WHEN strpos(people_info, '导演:') > 0
             THEN split_part(substr(people_info, strpos(people_info, '导演:') + 3), '主演:', 1) ELSE '' END AS raw
    FROM lines
)
SELECT people_info,
    list_filter(list_transform(string_split(replace(replace(raw, '...', ''), '…', ''), '/'),
        lambda x: trim(regexp_replace(x, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /')), lambda x: x <> '')[1:8] AS names
FROM d
