-- Catalogue rows whose displayed cells, joined by spaces, contain 'li' in
-- any case, with a score (NULL as 0) of at least 8.5.
SELECT movie_id, title, score_text FROM {catalog_listing}
WHERE contains(lower(concat_ws(' ', rank_text, title, foreign_title, year_text, genres_text, score_text, votes_text,
                               director)), 'li')
  AND coalesce(score, 0) >= 8.5
