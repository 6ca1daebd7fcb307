-- Whether each captured URL is allowed for the agent filmbot by its host's rules.
WITH u AS (
    SELECT DISTINCT url, lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host,
        regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?[^/?#:]*(?::[0-9]*)?([^?#]*)', 1) AS path,
        regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?[^/?#:]*(?::[0-9]*)?[^?#]*(?:\?([^#]*))?', 1) AS query
    FROM captured_pages
), t AS (SELECT url, host, CASE WHEN query <> '' THEN path || '?' || query ELSE path END AS target FROM u),
h AS (SELECT host, bool_or(lower(agent) = 'filmbot') AS has_agent FROM robots_rules GROUP BY host),
r AS (SELECT robots_rules.* FROM robots_rules JOIN h USING (host)
      WHERE CASE WHEN has_agent THEN lower(agent) = 'filmbot' ELSE agent = '*' END),
m AS (SELECT t.url, t.host, r.allow, r.rule_no FROM t LEFT JOIN r ON r.host = t.host AND starts_with(t.target, r.path_prefix))
SELECT url, host, CASE WHEN count(rule_no) > 0 THEN arg_min(allow, rule_no) ELSE true END AS allowed
FROM m GROUP BY url, host
