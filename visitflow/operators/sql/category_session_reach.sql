-- Expected result of category_session_reach, in DuckDB SQL over the raw tables.
WITH {session_actions}
SELECT click_category_id AS category_id, count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM acts WHERE click_category_id IS NOT NULL GROUP BY 1
