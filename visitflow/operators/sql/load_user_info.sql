-- Expected result of load_user_info, in DuckDB SQL over the raw tables.
SELECT * FROM user_info WHERE user_id IS NOT NULL
  AND user_id IN (SELECT user_id FROM user_info GROUP BY user_id HAVING count(*) = 1)
