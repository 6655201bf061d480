-- Expected result of session_user_conflicts, in DuckDB SQL over the raw tables.
WITH {session_actions}
SELECT session_id, user_ids, user_ids[1] AS assigned_user_id FROM (
  SELECT session_id, list_sort(list_distinct(list(user_id) FILTER (WHERE user_id IS NOT NULL))) AS user_ids
  FROM acts GROUP BY session_id
) WHERE len(user_ids) >= 2
