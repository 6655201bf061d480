typed AS (
  SELECT
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
    user_id,
    session_id,
    page_id,
    CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
    nullif(search_keyword, '') AS search_keyword,
    click_category_id,
    click_product_id,
    CASE WHEN order_category_ids IS NULL THEN NULL ELSE list_filter(list_transform(string_split(order_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN try_cast(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL) END AS order_category_ids,
    CASE WHEN order_product_ids IS NULL THEN NULL ELSE list_filter(list_transform(string_split(order_product_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN try_cast(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL) END AS order_product_ids,
    CASE WHEN pay_category_ids IS NULL THEN NULL ELSE list_filter(list_transform(string_split(pay_category_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN try_cast(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL) END AS pay_category_ids,
    CASE WHEN pay_product_ids IS NULL THEN NULL ELSE list_filter(list_transform(string_split(pay_product_ids, ','), lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?[0-9]+') THEN try_cast(trim(t) AS BIGINT) END), lambda x: x IS NOT NULL) END AS pay_product_ids
  FROM user_visit_action
)
