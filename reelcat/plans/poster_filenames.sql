-- Cache file name of each film's poster.
SELECT movie_id, CASE WHEN rank IS NOT NULL AND rank <> 0 THEN printf('%03d_', rank) ELSE '' END
    || substr(regexp_replace(trim(regexp_replace(coalesce(title_cn, ''), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /'), '(?:[\p{Z}\t-\r\x1c-\x1f\x85]|[\\/:*?"<>|])+', '_', 'g'), 1, 80)
    || '.' || CASE WHEN lower(regexp_extract(coalesce(poster_url, ''), '\.([^.]*)$', 1)) IN ('jpg', 'jpeg', 'png', 'webp')
                   THEN lower(regexp_extract(coalesce(poster_url, ''), '\.([^.]*)$', 1)) ELSE 'jpg' END AS name FROM {clean_movies}
