-- Expected result of multi_task_top_categories, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND TRUE),
{task_results}
SELECT taskid, category_id AS categoryid, click_count, order_count, pay_count FROM t_top
