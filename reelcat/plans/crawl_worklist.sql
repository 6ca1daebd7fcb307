-- Known list, detail and comment URLs without an ok capture that the rules allow for filmbot, with attempts.
WITH c AS (
    SELECT url, kind, page_id, label FROM captured_pages JOIN {page_triage} USING (page_id)
    WHERE kind IN ('list', 'detail', 'comments') AND host = 'films.example'
), k AS (SELECT url, kind FROM {follow_up_urls} UNION SELECT url, kind FROM c),
a AS (
    SELECT k.url, k.kind, count(page_id) AS attempts, arg_max(label, page_id) AS last_label
    FROM k LEFT JOIN c USING (url, kind) GROUP BY k.url, k.kind HAVING NOT coalesce(bool_or(label = 'ok'), false)
),
t AS (SELECT *, regexp_extract(url, '^[^:]*://[^/?#]*([^#]*)', 1) AS target FROM a),
r AS (
    SELECT * FROM robots_rules WHERE host = 'films.example' AND CASE
        WHEN EXISTS (SELECT 1 FROM robots_rules WHERE host = 'films.example' AND lower(agent) = 'filmbot') THEN lower(agent) = 'filmbot'
        ELSE agent = '*' END
)
SELECT url, kind, attempts, last_label FROM t
WHERE coalesce((SELECT arg_min(allow, rule_no) FROM r WHERE starts_with(target, path_prefix)), true)
