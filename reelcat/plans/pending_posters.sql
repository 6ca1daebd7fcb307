-- Posters still to download with the offset to resume from.
WITH f AS (
    SELECT movie_id, poster_url, 'posters/' || CASE WHEN rank IS NOT NULL AND rank <> 0 THEN printf('%03d_', rank) ELSE '' END
    || substr(regexp_replace(trim(regexp_replace(coalesce(title_cn, ''), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /'), '(?:[\p{Z}\t-\r\x1c-\x1f\x85]|[\\/:*?"<>|])+', '_', 'g'), 1, 80)
    || '.' || CASE WHEN lower(regexp_extract(coalesce(poster_url, ''), '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'webp')
                   THEN lower(regexp_extract(coalesce(poster_url, ''), '\.([^.]*)$', 1)) ELSE 'jpg' END AS target FROM {clean_movies}
    WHERE NOT (poster_url IS NULL OR regexp_replace(poster_url, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') = '')
)
SELECT movie_id, target, poster_url, coalesce((SELECT length FROM poster_files p WHERE p.path = target || '.part'), 0) AS offset
FROM f WHERE NOT EXISTS (SELECT 1 FROM poster_files p WHERE p.path = target AND p.length > 0)
