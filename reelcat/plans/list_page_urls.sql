-- List page URLs for page indexes 0 .. highest captured start / 25 of each
-- list base URL, and whether an ok capture of the URL exists.
WITH lists AS (
    SELECT regexp_extract(url, '^([^?#]*)', 1) AS seed,
           TRY_CAST(NULLIF(regexp_extract(url, '[?&]start=([0-9]+)', 1), '') AS INTEGER) AS start
    FROM captured_pages WHERE kind = 'list'
),
seeds AS (SELECT seed, CAST(floor(coalesce(max(start), 0) / 25) + 1 AS INTEGER) AS pages FROM lists GROUP BY seed),
urls AS (
    SELECT seed, CAST(i AS INTEGER) AS page_index, seed || '?start=' || CAST(i * 25 AS VARCHAR) || '&filter=' AS url
    FROM seeds, range(0, pages) AS r(i)
),
ok AS (
    SELECT DISTINCT url FROM captured_pages
    WHERE kind = 'list' AND status NOT IN (403, 429, 500, 502, 503, 504) AND status < 400
      AND NOT contains(html, '<form name="sec"') AND NOT contains(html, '载入中 ...')
)
SELECT u.seed, u.page_index, u.url, ok.url IS NOT NULL AS captured FROM urls u LEFT JOIN ok ON u.url = ok.url
