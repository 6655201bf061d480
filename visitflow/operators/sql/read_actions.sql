-- Expected result of read_actions, in DuckDB SQL over the raw tables.
SELECT * FROM user_visit_action
