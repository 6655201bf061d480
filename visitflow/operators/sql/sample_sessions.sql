-- Expected result of sample_sessions, in DuckDB SQL over the raw tables.
WITH {session_actions},
sessions AS (
  SELECT session_id,
    min(user_id) AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []::VARCHAR[]) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
    min(action_time) AS start_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length
  FROM acts
  GROUP BY session_id
),
enriched AS (
  SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
),
started AS (SELECT *, CAST(start_time AS DATE) AS start_date, hour(start_time) AS start_hour FROM enriched WHERE start_time IS NOT NULL),
hourly AS (SELECT start_date, start_hour, count(*) AS hour_count FROM started GROUP BY ALL),
quotas AS (
  SELECT start_date, start_hour,
    least(hour_count, (hour_count * (1000 // (SELECT count(DISTINCT start_date) FROM hourly))) // sum(hour_count) OVER (PARTITION BY start_date)) AS quota
  FROM hourly
)
SELECT session_id, start_date, start_hour::INTEGER AS start_hour FROM (
  SELECT s.*, q.quota, row_number() OVER (PARTITION BY s.start_date, s.start_hour ORDER BY md5('7:' || s.session_id), s.session_id) AS rn
  FROM started s JOIN quotas q ON s.start_date = q.start_date AND s.start_hour = q.start_hour
) WHERE rn <= quota
