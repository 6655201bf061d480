-- Expected result of category_funnel, in DuckDB SQL over the raw tables.
WITH {session_actions},
s_events AS (
  SELECT session_id, click_category_id AS category_id, 0 AS kind FROM acts WHERE click_category_id IS NOT NULL
  UNION ALL SELECT session_id, unnest(order_category_ids) AS category_id, 1 AS kind FROM acts
  UNION ALL SELECT session_id, unnest(pay_category_ids) AS category_id, 2 AS kind FROM acts
),
s_counts AS (
  SELECT session_id, category_id,
    count(CASE WHEN kind = 0 THEN 1 END) AS click_count,
    count(CASE WHEN kind = 1 THEN 1 END) AS order_count,
    count(CASE WHEN kind = 2 THEN 1 END) AS pay_count
  FROM s_events
  GROUP BY session_id, category_id
)
SELECT category_id, click_sessions, order_sessions, pay_sessions,
  CASE WHEN click_sessions > 0 THEN ((200 * order_sessions + click_sessions) // (2 * click_sessions)) / 100.0 ELSE 0.0 END::DOUBLE AS order_rate,
  CASE WHEN order_sessions > 0 THEN ((200 * pay_sessions + order_sessions) // (2 * order_sessions)) / 100.0 ELSE 0.0 END::DOUBLE AS pay_rate
FROM (
  SELECT category_id,
    count(CASE WHEN click_count > 0 THEN 1 END) AS click_sessions,
    count(CASE WHEN click_count > 0 AND order_count > 0 THEN 1 END) AS order_sessions,
    count(CASE WHEN click_count > 0 AND order_count > 0 AND pay_count > 0 THEN 1 END) AS pay_sessions
  FROM s_counts GROUP BY category_id
)
