-- The ten terms of each film's comments with the greatest occurrences * ln(films / films with the term).
WITH t AS (SELECT movie_id, unnest(flatten(list_transform(regexp_extract_all(lower(coalesce(content, '')), '\p{L}+'), lambda r: CASE WHEN regexp_full_match(r, '\p{Han}+') AND length(r) > 1 THEN list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) ELSE [r] END))) AS term FROM {clean_comments} WHERE movie_id IS NOT NULL),
c AS (SELECT movie_id, term, count(*) AS occurrences FROM t WHERE length(term) >= 2 AND term NOT IN (SELECT lower(token) FROM stop_words) GROUP BY ALL),
w AS (SELECT *, occurrences * ln((SELECT count(DISTINCT movie_id) FROM c) / count(*) OVER (PARTITION BY term)) AS weight FROM c)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS position, term, occurrences, weight
FROM w WHERE weight > 0 QUALIFY position <= 10
