-- Overall coverage rate and a verdict on detail fields.
WITH f AS (SELECT * FROM {clean_movies}), r AS (
SELECT 'movie_id' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(movie_id IS NOT NULL AND regexp_replace(movie_id, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') <> '') / count(*) END AS filled FROM f UNION ALL
SELECT 'rank' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(rank IS NOT NULL) / count(*) END AS filled FROM f UNION ALL
SELECT 'title_cn' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(title_cn IS NOT NULL AND regexp_replace(title_cn, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') <> '') / count(*) END AS filled FROM f UNION ALL
SELECT 'score' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(score IS NOT NULL) / count(*) END AS filled FROM f UNION ALL
SELECT 'votes' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(votes IS NOT NULL) / count(*) END AS filled FROM f UNION ALL
SELECT 'detail_url' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(detail_url IS NOT NULL AND regexp_replace(detail_url, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') <> '') / count(*) END AS filled FROM f UNION ALL
SELECT 'year' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(year IS NOT NULL) / count(*) END AS filled FROM f UNION ALL
SELECT 'genres' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(genres IS NOT NULL) / count(*) END AS filled FROM f UNION ALL
SELECT 'poster_path' AS field, CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(poster_path IS NOT NULL AND regexp_replace(poster_path, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') <> '') / count(*) END AS filled FROM f
)
, a AS (SELECT avg(filled) AS overall, avg(filled) FILTER (WHERE field IN ('year', 'genres', 'poster_path')) AS detail FROM r)
SELECT overall, overall < 0.65 AS overall_low, detail, CASE WHEN detail < 0.6 THEN 'low' WHEN detail < 0.85 THEN 'partial' ELSE 'full' END AS detail_level FROM a
