-- Cleaned comments as exported to JSON Lines, times as ISO text.
SELECT id, movie_id, user_name, rating_text, strftime(comment_time, '%Y-%m-%dT%H:%M:%S') AS comment_time,
       content, rating_stars
FROM {clean_comments}
