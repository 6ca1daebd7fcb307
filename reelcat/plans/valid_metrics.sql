-- Films with plausible score (0 to 10) and votes (>= 0); NULL title as ''.
SELECT movie_id, coalesce(title_cn, '') AS title_cn, score, votes
FROM {clean_movies}
WHERE votes IS NOT NULL AND votes >= 0 AND score IS NOT NULL AND score BETWEEN 0 AND 10
