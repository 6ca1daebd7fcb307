-- Runtime text to whole minutes.
SELECT DISTINCT runtime, TRY_CAST(nullif(regexp_extract(runtime, '([0-9]+)', 1), '') AS INTEGER) AS minutes
FROM film_records WHERE runtime IS NOT NULL
