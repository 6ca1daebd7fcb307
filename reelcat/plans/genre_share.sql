-- Share of each of the top eight genres among those eight.
WITH g AS (SELECT unnest(genres) AS genre FROM {clean_movies} WHERE genres IS NOT NULL),
c AS (SELECT genre, count(*) AS films FROM g GROUP BY genre),
t AS (SELECT CAST(row_number() OVER (ORDER BY films DESC, genre) AS INTEGER) AS position, genre, films
      FROM c ORDER BY films DESC, genre LIMIT 8)
SELECT position, genre, films, films / (SELECT sum(films) FROM t) AS share FROM t
