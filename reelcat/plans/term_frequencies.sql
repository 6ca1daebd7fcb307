-- The 180 most frequent comment terms, stop words removed.
WITH t AS (SELECT unnest(flatten(list_transform(regexp_extract_all(lower(coalesce(content, '')), '\p{L}+'), lambda r: CASE WHEN regexp_full_match(r, '\p{Han}+') AND length(r) > 1 THEN list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) ELSE [r] END))) AS token FROM {clean_comments}),
k AS (SELECT token FROM t WHERE length(token) >= 2 AND token NOT IN (SELECT lower(token) FROM stop_words)),
c AS (SELECT token, count(*) AS occurrences FROM k GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS position, token, occurrences
FROM c ORDER BY occurrences DESC, token LIMIT 180
