-- Expected result of user_retention, in DuckDB SQL over the raw tables.
WITH {session_actions},
active AS (
  SELECT DISTINCT user_id, CAST(action_time AS DATE) AS day FROM acts WHERE user_id IS NOT NULL AND action_time IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM firsts GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INT AS days_after, any_value(cohort_users) AS cohort_users,
  count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_after
