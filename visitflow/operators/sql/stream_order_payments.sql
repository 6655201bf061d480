-- Expected result of stream_order_payments, in DuckDB SQL over the raw tables.
WITH {session_actions},
payments AS (SELECT DISTINCT session_id, action_time AS paid_at FROM acts WHERE action_time IS NOT NULL AND pay_category_ids IS NOT NULL),
orders AS (
  SELECT row_number() OVER () AS order_id, session_id, action_time AS order_time, order_product_ids
  FROM acts WHERE action_time IS NOT NULL AND order_category_ids IS NOT NULL
)
SELECT any_value(o.session_id) AS session_id, any_value(order_time) AS order_time,
  first(order_product_ids) AS order_product_ids, min(paid_at) AS payment_time
FROM orders o LEFT JOIN payments p ON o.session_id = p.session_id AND paid_at BETWEEN order_time AND order_time + INTERVAL 1800 SECOND
GROUP BY order_id
