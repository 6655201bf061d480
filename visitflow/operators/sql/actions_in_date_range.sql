-- Expected result of actions_in_date_range, in DuckDB SQL over the raw tables.
SELECT * FROM user_visit_action WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END BETWEEN DATE '2024-03-10' AND DATE '2024-03-16'
