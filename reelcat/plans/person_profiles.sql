-- Films per role, active years and mean score of everyone that films name.
WITH f AS (SELECT * FROM {clean_movies}),
n AS (
    SELECT movie_id, year, score, unnest(directors) AS person, 'directed' AS role FROM f
    UNION SELECT movie_id, year, score, unnest(writers), 'written' FROM f
    UNION SELECT movie_id, year, score, unnest(actors), 'acted' FROM f
), p AS (
    SELECT person, movie_id, any_value(year) AS year, any_value(score) AS score, list(role) AS roles FROM n GROUP BY person, movie_id
)
SELECT person, count(*) AS films, count(*) FILTER (list_contains(roles, 'directed')) AS directed,
    count(*) FILTER (list_contains(roles, 'written')) AS written, count(*) FILTER (list_contains(roles, 'acted')) AS acted,
    min(year) FILTER (year BETWEEN 1880 AND 2100) AS first_year, max(year) FILTER (year BETWEEN 1880 AND 2100) AS last_year,
    avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score
FROM p GROUP BY person
