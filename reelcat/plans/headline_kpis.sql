-- Film and comment counts with mean score and mean votes.
SELECT count(*) AS films, (SELECT count(*) FROM {clean_comments}) AS comments,
       avg(score) AS mean_score, avg(votes) AS mean_votes
FROM {clean_movies}
