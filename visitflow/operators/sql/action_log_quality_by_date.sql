-- Expected result of action_log_quality_by_date, in DuckDB SQL over the raw tables.
WITH rows_ AS (
  SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, count(*) AS n FROM user_visit_action GROUP BY ALL
)
SELECT date,
  sum(n)::BIGINT AS row_count,
  (sum(n) - count(*))::BIGINT AS duplicate_rows,
  sum(CASE WHEN session_id IS NULL THEN n ELSE 0 END)::BIGINT AS no_session,
  sum(CASE WHEN user_id IS NULL THEN n ELSE 0 END)::BIGINT AS no_user,
  sum(CASE WHEN CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END IS NULL THEN n ELSE 0 END)::BIGINT AS bad_time,
  sum(CASE WHEN coalesce(len(list_filter(string_split(order_category_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) OR coalesce(len(list_filter(string_split(order_product_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) OR coalesce(len(list_filter(string_split(pay_category_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) OR coalesce(len(list_filter(string_split(pay_product_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) THEN n ELSE 0 END)::BIGINT AS bad_token,
  sum(CASE WHEN coalesce(date_diff('day', CAST(CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS DATE), CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END) >= 1, false) THEN n ELSE 0 END)::BIGINT AS late_rows
FROM rows_ GROUP BY date
