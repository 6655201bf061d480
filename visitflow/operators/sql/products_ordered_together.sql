-- Expected result of products_ordered_together, in DuckDB SQL over the raw tables.
WITH {session_actions},
orders AS (
  SELECT row_number() OVER () AS order_id, list_distinct(order_product_ids) AS products FROM acts WHERE len(order_product_ids) > 0
),
items AS (SELECT order_id, unnest(products) AS product FROM orders),
counts AS (SELECT product, count(*) AS orders FROM items GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together,
  any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
  count(*)::DOUBLE * (SELECT count(*) FROM orders) / (any_value(ca.orders)::DOUBLE * any_value(cb.orders)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product < b.product
JOIN counts ca ON ca.product = a.product JOIN counts cb ON cb.product = b.product
GROUP BY a.product, b.product
