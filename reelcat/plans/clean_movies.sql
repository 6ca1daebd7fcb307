-- Current cleaned film table: latest row per non-empty movie_id, '' to NULL,
-- NaN scores to NULL, runtime minutes, split lists, credit-line backfill.
WITH latest AS (
    SELECT * FROM film_records WHERE movie_id <> ''
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1
), blanked AS (
    SELECT movie_id, rank, nullif(title_cn, '') AS title_cn, nullif(title_foreign, '') AS title_foreign,
           CASE WHEN isnan(score) OR isinf(score) THEN NULL ELSE score END AS score, votes,
           nullif(people_info, '') AS people_info, nullif(quote, '') AS quote, nullif(detail_url, '') AS detail_url,
           year, nullif(runtime, '') AS runtime, nullif(genres, '') AS genres, nullif(imdb_url, '') AS imdb_url,
           nullif(imdb_id, '') AS imdb_id,
           CASE WHEN isnan(imdb_rating) OR isinf(imdb_rating) THEN NULL ELSE imdb_rating END AS imdb_rating,
           nullif(summary, '') AS summary, nullif(directors, '') AS directors, nullif(writers, '') AS writers,
           nullif(actors, '') AS actors, nullif(country, '') AS country, nullif(language, '') AS language,
           nullif(poster_url, '') AS poster_url, nullif(poster_path, '') AS poster_path, seq
    FROM latest
), listed AS (
    SELECT *,
        list_filter(list_transform(regexp_split_to_array(genres, '[,，/、\p{Z}\t-\r\x1c-\x1f\x85]+'),
            lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS g_list,
        list_filter(list_transform(string_split(directors, ','),
            lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS d_list,
        list_filter(list_transform(string_split(writers, ','),
            lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS w_list,
        list_filter(list_transform(string_split(actors, ','),
            lambda x: regexp_replace(x, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')), lambda x: x <> '') AS a_list,
        trim(regexp_replace(coalesce(people_info, ''), '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /') AS pi
    FROM blanked
), credit AS (
    SELECT *,
        pi <> '' AND lower(pi) NOT IN ('nan', 'none', '<na>') AND people_info IS NOT NULL AS usable,
        regexp_matches(pi, '^(.*?)(?:^|[ /])((?:18|19|20)[0-9]{2})([ /(].*)?$') AS has_year
    FROM listed
), credit2 AS (
    SELECT *,
        CASE WHEN has_year THEN regexp_extract(pi, '^(.*?)(?:^|[ /])((?:18|19|20)[0-9]{2})([ /(].*)?$', 1) ELSE pi END AS people,
        CASE WHEN has_year THEN CAST(regexp_extract(pi, '^(.*?)(?:^|[ /])((?:18|19|20)[0-9]{2})([ /(].*)?$', 2) AS INTEGER) END AS p_year,
        CASE WHEN has_year THEN regexp_extract(pi, '^(.*?)(?:^|[ /])((?:18|19|20)[0-9]{2})([ /(].*)?$', 3) ELSE '' END AS tail
    FROM credit
), credit3 AS (
    SELECT *,
        CASE WHEN strpos(people, '导演:') > 0 THEN substr(people, strpos(people, '导演:') + 3) END AS after_d
    FROM credit2
), credit4 AS (
    SELECT *,
        CASE WHEN after_d IS NOT NULL THEN split_part(after_d, '主演:', 1) ELSE '' END AS d_raw,
        CASE WHEN after_d IS NOT NULL THEN
                CASE WHEN strpos(after_d, '主演:') > 0 THEN substr(after_d, strpos(after_d, '主演:') + 3) ELSE '' END
             WHEN strpos(people, '主演:') > 0 THEN substr(people, strpos(people, '主演:') + 3) ELSE '' END AS a_raw,
        list_filter(list_transform(string_split(tail, '/'),
            lambda x: trim(regexp_replace(x, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /')),
            lambda x: regexp_replace(x, '\(.+\)$', '') <> '' AND NOT regexp_full_match(regexp_replace(x, '\(.+\)$', ''), '(18|19|20)[0-9][0-9]')) AS parts
    FROM credit3
), credit5 AS (
    SELECT *,
        list_filter(list_transform(string_split(replace(replace(d_raw, '...', ''), '…', ''), '/'),
            lambda x: trim(regexp_replace(x, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /')), lambda x: x <> '')[1:8] AS p_dirs,
        list_filter(list_transform(string_split(replace(replace(a_raw, '...', ''), '…', ''), '/'),
            lambda x: trim(regexp_replace(x, '[\p{Z}\t-\r\x1c-\x1f\x85]+', ' ', 'g'), ' /')), lambda x: x <> '')[1:8] AS p_acts,
        list_filter(string_split(coalesce(parts[2], ''), ' '), lambda x: x <> '') AS p_genres
    FROM credit4
)
SELECT movie_id, rank, title_cn, title_foreign, score, votes, people_info, quote, detail_url,
    CASE WHEN year IS NULL AND usable THEN p_year ELSE year END AS year,
    TRY_CAST(nullif(regexp_extract(runtime, '([0-9]+)', 1), '') AS INTEGER) AS runtime,
    CASE WHEN len(g_list) > 0 THEN g_list WHEN usable AND len(p_genres) > 0 THEN p_genres END AS genres,
    imdb_url, imdb_id, imdb_rating, summary,
    CASE WHEN len(d_list) > 0 THEN d_list WHEN usable AND len(p_dirs) > 0 THEN p_dirs END AS directors,
    CASE WHEN len(w_list) > 0 THEN w_list END AS writers,
    CASE WHEN len(a_list) > 0 THEN a_list WHEN usable AND len(p_acts) > 0 THEN p_acts END AS actors,
    CASE WHEN country IS NULL AND usable THEN parts[1] ELSE country END AS country,
    language, poster_url, poster_path, seq
FROM credit5
