-- Expected result of task_session_sample, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT taskid, session_id AS sessionid, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
  nullif(array_to_string(search_keywords, ','), '') AS search_keywords, nullif(array_to_string(click_category_ids, ','), '') AS click_category_ids
FROM t_sample
