-- Captured pages per host and triage label.
SELECT host, label, CAST(count(*) AS BIGINT) AS pages FROM {page_triage} GROUP BY host, label
