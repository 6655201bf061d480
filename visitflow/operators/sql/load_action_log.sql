-- Expected result of load_action_log, in DuckDB SQL over the raw tables.
WITH {typed_actions}
SELECT * FROM typed WHERE session_id IS NOT NULL
