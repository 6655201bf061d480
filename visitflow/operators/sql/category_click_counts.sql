-- Expected result of category_click_counts, in DuckDB SQL over the raw tables.
WITH {session_actions}
SELECT click_category_id AS category_id, count(*) AS click_count FROM acts WHERE click_category_id IS NOT NULL GROUP BY 1
