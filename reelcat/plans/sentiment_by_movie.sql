-- The fifteen films whose comments score most positive on average.
WITH occ AS (SELECT positive AS y, unnest(flatten(list_transform(regexp_extract_all(lower(coalesce(text, '')), '\p{L}+'), lambda r: CASE WHEN regexp_full_match(r, '\p{Han}+') AND length(r) > 1 THEN list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) ELSE [r] END))) AS token FROM sentiment_train),
c AS (SELECT token, count(*) FILTER (WHERE y = 1) AS c1, count(*) FILTER (WHERE y = 0) AS c0 FROM occ GROUP BY token),
tot AS (SELECT sum(c1) AS n1, sum(c0) AS n0, count(*) AS v FROM c),
w AS (SELECT token, ln((c1 + 1) / (n1 + v)) - ln((c0 + 1) / (n0 + v)) AS weight FROM c, tot),
pr AS (SELECT ln(count(*) FILTER (WHERE positive = 1) / count(*) FILTER (WHERE positive = 0)) AS prior FROM sentiment_train),
cc AS (SELECT id, movie_id, content FROM {clean_comments}),
ct AS (SELECT id, unnest(flatten(list_transform(regexp_extract_all(lower(coalesce(content, '')), '\p{L}+'), lambda r: CASE WHEN regexp_full_match(r, '\p{Han}+') AND length(r) > 1 THEN list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) ELSE [r] END))) AS token FROM cc),
s AS (SELECT ct.id, sum(coalesce(w.weight, 0)) AS s FROM ct LEFT JOIN w USING (token) GROUP BY ct.id),
scores AS (SELECT cc.id, CASE WHEN s.id IS NULL THEN 0.5 ELSE 1 / (1 + exp(-(prior + s.s))) END AS score
           FROM cc LEFT JOIN s USING (id), pr)
, per AS (SELECT cc.movie_id, avg(score) AS mean_score, count(*) AS comments FROM scores JOIN cc USING (id) GROUP BY cc.movie_id)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, per.movie_id) AS INTEGER) AS position, per.movie_id,
       coalesce(f.title_cn, per.movie_id) AS title, mean_score, comments
FROM per LEFT JOIN {clean_movies} f ON f.movie_id = per.movie_id
ORDER BY mean_score DESC, per.movie_id LIMIT 15
