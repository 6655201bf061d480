-- Expected result of search_attribution, in DuckDB SQL over the raw tables.
WITH {session_actions},
timed AS (SELECT * FROM acts WHERE action_time IS NOT NULL),
searches AS (
  SELECT session_id, action_time AS searched_at, min(search_keyword) AS keyword
  FROM timed WHERE search_keyword IS NOT NULL GROUP BY session_id, action_time
),
business AS (
  SELECT session_id, action_time, (order_category_ids IS NOT NULL)::INT AS orders, (pay_category_ids IS NOT NULL)::INT AS payments
  FROM timed WHERE order_category_ids IS NOT NULL OR pay_category_ids IS NOT NULL
),
credited AS (
  SELECT keyword, 0 AS searches, orders, payments
  FROM business ASOF LEFT JOIN searches ON business.session_id = searches.session_id AND action_time >= searched_at
)
SELECT keyword AS search_keyword, sum(searches)::BIGINT AS searches, sum(orders)::BIGINT AS orders, sum(payments)::BIGINT AS payments
FROM (
  SELECT * FROM credited
  UNION ALL SELECT search_keyword, 1, 0, 0 FROM timed WHERE search_keyword IS NOT NULL
)
GROUP BY keyword
