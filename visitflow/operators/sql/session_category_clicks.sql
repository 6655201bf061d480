-- Expected result of session_category_clicks, in DuckDB SQL over the raw tables.
WITH {session_actions},
clicks AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM acts WHERE click_category_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM clicks
