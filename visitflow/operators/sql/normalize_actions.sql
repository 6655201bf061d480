-- Expected result of normalize_actions, in DuckDB SQL over the raw tables.
WITH {typed_actions}
SELECT * FROM typed
