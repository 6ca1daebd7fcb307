-- The cached poster file each film shows, if any.
WITH files AS (
    SELECT path, substr(path, 9) AS name FROM poster_files
    WHERE length > 0 AND NOT ends_with(path, '.part') AND starts_with(path, 'posters/')
), f AS (SELECT movie_id, rank, title_cn, poster_path, (poster_path IS NULL OR regexp_replace(poster_path, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') = '') AS no_path FROM {clean_movies})
SELECT movie_id,
    CASE WHEN NOT no_path THEN (SELECT min(path) FROM files WHERE files.path = f.poster_path)
         ELSE coalesce(
            CASE WHEN rank IS NOT NULL AND rank <> 0 THEN
                (SELECT min(path) FROM files WHERE regexp_extract(name, '^([0-9]+_)', 1) = printf('%03d_', f.rank)) END,
            CASE WHEN title_cn IS NOT NULL AND title_cn <> '' THEN
                (SELECT min(path) FROM files WHERE contains(files.name, f.title_cn)) END)
    END AS path
FROM f
