-- Detail and comment page URLs of every film, on-site, without repeats.
WITH u AS (
    SELECT detail_url AS url, 'detail' AS kind, movie_id FROM film_records WHERE detail_url IS NOT NULL AND detail_url <> ''
    UNION ALL
    SELECT detail_url || 'comments?status=P', 'comments', movie_id FROM film_records WHERE detail_url IS NOT NULL AND detail_url <> ''
)
SELECT url, kind, min(movie_id) AS movie_id FROM u WHERE lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) = 'films.example' GROUP BY url, kind
