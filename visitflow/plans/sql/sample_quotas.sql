-- Expected result of sample_quotas, in DuckDB SQL over the raw tables.
WITH {decoded_tasks},
tasks AS (SELECT task_id AS taskid, * EXCLUDE (task_id, error) FROM decoded WHERE error IS NULL AND task_id = 3),
{task_results}
SELECT start_date, start_hour::INTEGER AS start_hour, hour_count, day_count, per_day, quota FROM t_quotas
