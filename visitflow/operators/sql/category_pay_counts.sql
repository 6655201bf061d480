-- Expected result of category_pay_counts, in DuckDB SQL over the raw tables.
WITH {session_actions}
SELECT category_id, count(*) AS pay_count FROM (SELECT unnest(pay_category_ids) AS category_id FROM acts) GROUP BY 1
