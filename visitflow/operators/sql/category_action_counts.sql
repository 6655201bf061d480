-- Expected result of category_action_counts, in DuckDB SQL over the raw tables.
WITH {session_actions},
events AS (
  SELECT click_category_id AS category_id, 0 AS kind FROM acts WHERE click_category_id IS NOT NULL
  UNION ALL SELECT unnest(order_category_ids) AS category_id, 1 AS kind FROM acts
  UNION ALL SELECT unnest(pay_category_ids) AS category_id, 2 AS kind FROM acts
),
counts AS (
  SELECT category_id,
    count(CASE WHEN kind = 0 THEN 1 END) AS click_count,
    count(CASE WHEN kind = 1 THEN 1 END) AS order_count,
    count(CASE WHEN kind = 2 THEN 1 END) AS pay_count
  FROM events
  GROUP BY category_id
)
SELECT * FROM counts
