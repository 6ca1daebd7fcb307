-- Per film id the latest film item with an id and a rank.
SELECT movie_id, rank, title_cn, title_foreign, score, votes, people_info, detail_url, year, runtime, genres,
       directors, actors, poster_url, seq
FROM crawl_items WHERE item_type = 'movie' AND movie_id <> '' AND rank IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY seq DESC) = 1
