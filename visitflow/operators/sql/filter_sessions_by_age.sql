-- Expected result of filter_sessions_by_age, in DuckDB SQL over the raw tables.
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
SELECT session_id, user_id, search_keywords, click_category_ids, start_time, visit_length, step_length, age, professional, city, sex FROM enriched WHERE age BETWEEN 20 AND 35
