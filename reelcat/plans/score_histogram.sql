-- Fifteen equal-width score bins between the smallest and largest score.
WITH s AS (SELECT score FROM {clean_movies} WHERE score IS NOT NULL),
b AS (SELECT CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
             CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
      FROM s HAVING count(*) > 0),
w AS (SELECT lo, hi, (hi - lo) / 15 AS width FROM b),
guess AS (SELECT score, lo, width, least(greatest(floor((score - lo) / width) + 1, 1), 15) AS g FROM s, w),
binned AS (SELECT CAST(CASE WHEN g > 1 AND score < lo + (g - 1) * width THEN g - 1
                            WHEN g < 15 AND score >= lo + g * width THEN g + 1 ELSE g END AS INTEGER) AS bin
           FROM guess),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 16))
SELECT grid.bin, lo + (grid.bin - 1) * width AS lower, lo + grid.bin * width AS upper,
       CAST(count(binned.bin) AS BIGINT) AS films
FROM grid CROSS JOIN w LEFT JOIN binned ON binned.bin = grid.bin
GROUP BY grid.bin, lo, width
