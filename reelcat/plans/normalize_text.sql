-- Comment text with white space runs collapsed and spaces and '/' trimmed.
SELECT id, trim(regexp_replace(content, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /') AS content FROM film_comments
