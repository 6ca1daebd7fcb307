-- The catalogue in rank order (NULL ranks last, then film id) with display
-- texts: placeholders for missing values, one-decimal scores, grouped votes.
SELECT CAST(row_number() OVER (ORDER BY rank ASC NULLS LAST, movie_id) AS INTEGER) AS ordinal, movie_id,
    coalesce(CAST(rank AS VARCHAR), '—') AS rank_text,
    coalesce(title_cn, '（无片名）') AS title,
    coalesce(title_foreign, '') AS foreign_title,
    coalesce(CAST(year AS VARCHAR), '不详') AS year_text,
    coalesce(array_to_string(genres, ','), '不详') AS genres_text,
    score,
    coalesce(format('{:,.1f}', score), '无评分') AS score_text,
    coalesce(format('{:,}', votes), '不详') AS votes_text,
    CASE WHEN people_info IS NULL OR strpos(people_info, '导演:') = 0 THEN '未知' ELSE coalesce(nullif(regexp_replace(split_part(split_part(substr(people_info, strpos(people_info, '导演:') + 3), '主演:', 1), '  ', 1), '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g'), ''), '未知') END AS director,
    year IS NOT NULL AND year <> 0 AND genres IS NOT NULL AS complete
FROM {clean_movies}
