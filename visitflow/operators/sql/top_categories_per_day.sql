-- Expected result of top_categories_per_day, in DuckDB SQL over the raw tables.
WITH {session_actions},
dated AS (SELECT * FROM acts WHERE date IS NOT NULL),
d_events AS (
  SELECT date, click_category_id AS category_id, 0 AS kind FROM dated WHERE click_category_id IS NOT NULL
  UNION ALL SELECT date, unnest(order_category_ids) AS category_id, 1 AS kind FROM dated
  UNION ALL SELECT date, unnest(pay_category_ids) AS category_id, 2 AS kind FROM dated
),
d_counts AS (
  SELECT date, category_id,
    count(CASE WHEN kind = 0 THEN 1 END) AS click_count,
    count(CASE WHEN kind = 1 THEN 1 END) AS order_count,
    count(CASE WHEN kind = 2 THEN 1 END) AS pay_count
  FROM d_events
  GROUP BY date, category_id
)
SELECT * FROM (
  SELECT date, category_id, click_count, order_count, pay_count,
    row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC)::INTEGER AS category_rank FROM d_counts
) WHERE category_rank <= 10
