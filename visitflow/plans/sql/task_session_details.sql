-- Expected result of task_session_details, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT taskid, user_id AS userid, session_id AS sessionid, page_id AS pageid,
  strftime(action_time, '%Y-%m-%d %H:%M:%S') AS action_time, search_keyword, click_category_id, click_product_id,
  nullif(array_to_string(order_category_ids, ','), '') AS order_category_ids, nullif(array_to_string(order_product_ids, ','), '') AS order_product_ids, nullif(array_to_string(pay_category_ids, ','), '') AS pay_category_ids, nullif(array_to_string(pay_product_ids, ','), '') AS pay_product_ids
FROM details d
WHERE d.session_id IN (SELECT session_id FROM t_sample UNION SELECT session_id FROM t_top_sessions)
