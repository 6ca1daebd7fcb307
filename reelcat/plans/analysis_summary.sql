-- One-row dashboard summary, in terms of the results it draws on.
SELECT k.films, k.comments, k.mean_score, k.mean_votes, c.r AS correlation, v.overall AS coverage,
    (SELECT rate FROM {sentiment_distribution} WHERE label = 'positive') AS positive_rate,
    (SELECT title_cn FROM {top_rated} WHERE position = 1) AS top_title,
    (SELECT genre FROM {genre_distribution} WHERE position = 1) AS top_genre,
    CASE WHEN k.films < 25 THEN 'small' WHEN k.films >= 250 THEN 'complete' ELSE 'partial' END AS sample
FROM {headline_kpis} k, {score_vote_correlation} c, {coverage_verdict} v
