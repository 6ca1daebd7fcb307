-- Users by the month of their first comment, and the share of them active in each month since.
WITH a AS (SELECT DISTINCT user_name, CAST(date_trunc('month', comment_time) AS DATE) AS month FROM {clean_comments}
           WHERE user_name IS NOT NULL AND comment_time IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY user_name) AS cohort FROM a),
u AS (SELECT cohort, count(DISTINCT user_name) AS users FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months, count(*) AS active, any_value(users) AS users, count(*) / any_value(users) AS share
FROM c JOIN u USING (cohort) GROUP BY cohort, month
