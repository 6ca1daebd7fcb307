-- Labelled texts per fold, given label and label predicted by weights of the other folds.
WITH s AS (
    SELECT sample_id % 5 AS fold, sample_id, positive, flatten(list_transform(regexp_extract_all(lower(text), '\p{L}+'), lambda r: CASE WHEN regexp_full_match(r, '\p{Han}+') AND length(r) > 1 THEN list_transform(range(1, length(r)), lambda i: substr(r, i, 2)) ELSE [r] END)) AS tokens
    FROM sentiment_train
), t AS (SELECT fold, sample_id, positive, unnest(tokens) AS token FROM s),
f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(5)),
d AS (SELECT f.fold, count(*) FILTER (positive = 1) AS d1, count(*) FILTER (positive = 0) AS d0 FROM f LEFT JOIN s ON s.fold <> f.fold GROUP BY f.fold),
c AS (SELECT f.fold, token, count(*) FILTER (positive = 1) AS c1, count(*) FILTER (positive = 0) AS c0 FROM f JOIN t ON t.fold <> f.fold GROUP BY f.fold, token),
n AS (SELECT fold, sum(c1) AS n1, sum(c0) AS n0, count(*) AS v FROM c GROUP BY fold),
w AS (SELECT fold, token, ln((c1 + 1) / (n1 + v)) - ln((c0 + 1) / (n0 + v)) AS weight FROM c JOIN n USING (fold)),
x AS (SELECT t.fold, sample_id, sum(coalesce(weight, 0)) AS total FROM t LEFT JOIN w ON w.fold = t.fold AND w.token = t.token GROUP BY t.fold, sample_id),
p AS (
    SELECT s.fold, positive, CASE WHEN x.total IS NULL OR d1 = 0 OR d0 = 0 THEN 0.5 ELSE 1 / (1 + exp(-(ln(d1 / greatest(d0, 1)) + x.total))) END AS score
    FROM s JOIN d ON d.fold = s.fold LEFT JOIN x ON x.sample_id = s.sample_id
), q AS (SELECT fold, positive, CASE WHEN score > 0.6 THEN 'positive' WHEN score < 0.4 THEN 'negative' ELSE 'neutral' END AS predicted FROM p)
SELECT f.fold, CAST(a.positive AS INTEGER) AS positive, b.predicted, count(q.fold) AS samples
FROM f CROSS JOIN (VALUES (0), (1)) a(positive) CROSS JOIN (VALUES ('positive'), ('neutral'), ('negative')) b(predicted)
LEFT JOIN q ON q.fold = f.fold AND q.positive = a.positive AND q.predicted = b.predicted GROUP BY ALL
