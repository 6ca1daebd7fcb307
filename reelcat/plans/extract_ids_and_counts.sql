-- Film id from the URL; IMDb id, first vote count and year span from the page.
SELECT page_id, regexp_extract(url, '/subject/([0-9]+)/', 1) AS url_movie_id,
    regexp_extract(html, 'title/(tt[0-9]+)', 1) AS imdb_id,
    coalesce(TRY_CAST(regexp_extract(html, '(?s)^.*?([0-9]*)人评价', 1) AS BIGINT), 0) AS first_votes,
    TRY_CAST(nullif(regexp_extract(html, '(?s)class="year">.*?([0-9]{4})', 1), '') AS INTEGER) AS year
FROM captured_pages
