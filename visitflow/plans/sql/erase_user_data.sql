-- Expected result of erase_user_data, in DuckDB SQL over the raw tables.
WITH {session_actions}
SELECT * FROM acts
WHERE session_id NOT IN (SELECT session_id FROM acts WHERE user_id IN (77, 101))
