-- Expected result of category_order_counts, in DuckDB SQL over the raw tables.
WITH {session_actions}
SELECT category_id, count(*) AS order_count FROM (SELECT unnest(order_category_ids) AS category_id FROM acts) GROUP BY 1
