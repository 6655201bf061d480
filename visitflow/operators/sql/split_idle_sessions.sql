-- Expected result of split_idle_sessions, in DuckDB SQL over the raw tables.
WITH {visits}
SELECT * FROM visits
