-- Gaussian kernel density of scores on 200 points, scaled to histogram counts.
WITH s AS (SELECT score FROM {clean_movies} WHERE score IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(score) AS sd, min(score) AS lo, max(score) AS hi FROM s),
p AS (SELECT *, sd * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND sd > 0),
grid AS (SELECT CAST(range AS INTEGER) AS k, lo + range * (hi - lo) / 199 AS g, n, h, lo, hi FROM p, range(0, 200))
SELECT k, g AS point,
       sum(exp(-pow(g - score, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 15 AS value
FROM grid, s GROUP BY k, g, n, h, lo, hi
