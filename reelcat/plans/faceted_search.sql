-- Catalogue search with the example filters: 'l' in either title or any
-- genre (any case), the genre 音乐, a score of at least 8.0 (NULL as 0) and
-- films of the 1940s.
SELECT movie_id, title_cn, score, year FROM {clean_movies}
WHERE (contains(lower(coalesce(title_cn, '')), 'l') OR contains(lower(coalesce(title_foreign, '')), 'l')
       OR coalesce(len(list_filter(genres, lambda g: contains(lower(g), 'l'))) > 0, false))
  AND coalesce(len(list_filter(genres, lambda g: lower(g) = '音乐')) > 0, false)
  AND coalesce(score, 0) >= 8.0
  AND year IS NOT NULL AND year <> 0
  AND CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' = '1940s'
