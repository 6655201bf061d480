-- Expected result of visit_length_histogram, in DuckDB SQL over the raw tables.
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
)
SELECT b.bucket, coalesce(c.n, 0)::BIGINT AS session_count
FROM (VALUES ('1s_3s', 0), ('4s_6s', 1), ('7s_9s', 2), ('10s_30s', 3), ('30s_60s', 4), ('1m_3m', 5), ('3m_10m', 6), ('10m_30m', 7), ('30m', 8)) b(bucket, pos)
LEFT JOIN (SELECT CASE WHEN visit_length BETWEEN 1 AND 3 THEN '1s_3s' WHEN visit_length BETWEEN 4 AND 6 THEN '4s_6s' WHEN visit_length BETWEEN 7 AND 9 THEN '7s_9s' WHEN visit_length BETWEEN 10 AND 30 THEN '10s_30s' WHEN visit_length BETWEEN 31 AND 60 THEN '30s_60s' WHEN visit_length BETWEEN 61 AND 180 THEN '1m_3m' WHEN visit_length BETWEEN 181 AND 600 THEN '3m_10m' WHEN visit_length BETWEEN 601 AND 1800 THEN '10m_30m' WHEN visit_length >= 1801 THEN '30m' END AS bucket, count(*) AS n FROM enriched GROUP BY 1) c ON b.bucket = c.bucket
