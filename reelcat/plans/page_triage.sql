-- Each capture labelled retry, error, challenge or ok, with its host.
SELECT page_id, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host,
    CASE WHEN status IN (403, 429, 500, 502, 503, 504) THEN 'retry' WHEN status >= 400 THEN 'error'
         WHEN contains(html, '<form name="sec"') OR contains(html, '载入中 ...') THEN 'challenge' ELSE 'ok' END AS label
FROM captured_pages
