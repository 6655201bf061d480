-- Expected result of quarantine_bad_actions, in DuckDB SQL over the raw tables.
SELECT * FROM (SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, list_filter([
    CASE WHEN CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END IS NULL THEN 'bad_date' END,
    CASE WHEN CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END IS NULL THEN 'bad_time' END,
    CASE WHEN coalesce(len(list_filter(string_split(order_category_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) OR coalesce(len(list_filter(string_split(order_product_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) OR coalesce(len(list_filter(string_split(pay_category_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) OR coalesce(len(list_filter(string_split(pay_product_ids, ','), lambda t: NOT coalesce(regexp_full_match(trim(t), '[+-]?[0-9]+') AND try_cast(trim(t) AS BIGINT) IS NOT NULL, false))) > 0, false) THEN 'bad_token' END,
    CASE WHEN session_id IS NULL THEN 'no_session' END,
    CASE WHEN user_id IS NULL THEN 'no_user' END
  ], lambda x: x IS NOT NULL) AS reasons FROM user_visit_action) WHERE len(reasons) > 0
