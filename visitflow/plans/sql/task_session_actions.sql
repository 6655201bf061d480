-- Expected result of task_session_actions, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids FROM details
