-- Expected result of step_length_histogram, in DuckDB SQL over the raw tables.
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
FROM (VALUES ('1_3', 0), ('4_6', 1), ('7_9', 2), ('10_30', 3), ('30_60', 4), ('60', 5)) b(bucket, pos)
LEFT JOIN (SELECT CASE WHEN step_length BETWEEN 1 AND 3 THEN '1_3' WHEN step_length BETWEEN 4 AND 6 THEN '4_6' WHEN step_length BETWEEN 7 AND 9 THEN '7_9' WHEN step_length BETWEEN 10 AND 30 THEN '10_30' WHEN step_length BETWEEN 31 AND 60 THEN '30_60' WHEN step_length >= 61 THEN '60' END AS bucket, count(*) AS n FROM enriched GROUP BY 1) c ON b.bucket = c.bucket
