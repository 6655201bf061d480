-- Expected result of sampled_session_actions, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword, a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids, a.pay_category_ids, a.pay_product_ids FROM details a WHERE a.session_id IN (SELECT session_id FROM t_sample)
