-- Expected result of task_top_sessions, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT taskid, category_id AS categoryid, session_id AS sessionid, click_count FROM t_top_sessions
