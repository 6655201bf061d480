-- Expected result of top_categories_by_city, in DuckDB SQL over the raw tables.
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
city_acts AS (SELECT e.city, a.* FROM acts a JOIN enriched e ON a.session_id = e.session_id),
c_events AS (
  SELECT city, click_category_id AS category_id, 0 AS kind FROM city_acts WHERE click_category_id IS NOT NULL
  UNION ALL SELECT city, unnest(order_category_ids) AS category_id, 1 AS kind FROM city_acts
  UNION ALL SELECT city, unnest(pay_category_ids) AS category_id, 2 AS kind FROM city_acts
),
c_counts AS (
  SELECT city, category_id,
    count(CASE WHEN kind = 0 THEN 1 END) AS click_count,
    count(CASE WHEN kind = 1 THEN 1 END) AS order_count,
    count(CASE WHEN kind = 2 THEN 1 END) AS pay_count
  FROM c_events
  GROUP BY city, category_id
)
SELECT * FROM (
  SELECT city, category_id, click_count, order_count, pay_count,
    row_number() OVER (PARTITION BY city ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC)::INTEGER AS category_rank FROM c_counts
) WHERE category_rank <= 10
