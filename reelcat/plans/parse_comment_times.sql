-- Comment time text to a zone-less timestamp, row by row.
WITH t AS (
    SELECT DISTINCT comment_time, regexp_replace(comment_time, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS t
    FROM film_comments WHERE comment_time IS NOT NULL
)
SELECT comment_time,
    CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$')
         THEN TRY_CAST(t AS TIMESTAMP) END AS parsed
FROM t
