-- Expected result of filter_sessions_for_task, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT session_id, user_id, search_keywords, click_category_ids, start_time, visit_length, step_length, age, professional, city, sex FROM selected
