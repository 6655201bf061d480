in_range AS (
  SELECT t.taskid, a.*
  FROM typed a JOIN tasks t
    ON (t.start_date IS NULL OR a.date >= t.start_date) AND (t.end_date IS NULL OR a.date <= t.end_date)
  WHERE a.session_id IS NOT NULL
),
t_sessions AS (
  SELECT taskid, session_id,
    min(user_id) AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []::VARCHAR[]) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
    min(action_time) AS start_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length
  FROM in_range
  GROUP BY taskid, session_id
),
t_enriched AS (
  SELECT s.taskid, s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
  FROM t_sessions s JOIN user_info u ON s.user_id = u.user_id
),
selected AS (
  SELECT e.*
  FROM t_enriched e JOIN tasks t ON e.taskid = t.taskid
  WHERE (t.start_age IS NULL OR t.end_age IS NULL OR e.age BETWEEN t.start_age AND t.end_age)
    AND (t.professionals IS NULL OR len(t.professionals) = 0 OR coalesce(list_contains(t.professionals, e.professional), false))
    AND (t.cities IS NULL OR len(t.cities) = 0 OR coalesce(list_contains(t.cities, e.city), false))
    AND (t.sex IS NULL OR e.sex = t.sex)
    AND (t.keywords IS NULL OR len(t.keywords) = 0 OR list_has_any(e.search_keywords, t.keywords))
    AND (t.category_ids IS NULL OR len(t.category_ids) = 0 OR list_has_any(e.click_category_ids, t.category_ids))
),
details AS (
  SELECT a.* FROM in_range a
  WHERE EXISTS (SELECT 1 FROM selected s WHERE s.taskid = a.taskid AND s.session_id = a.session_id)
),
t_events AS (
  SELECT taskid, click_category_id AS category_id, 0 AS kind FROM details WHERE click_category_id IS NOT NULL
  UNION ALL SELECT taskid, unnest(order_category_ids) AS category_id, 1 AS kind FROM details
  UNION ALL SELECT taskid, unnest(pay_category_ids) AS category_id, 2 AS kind FROM details
),
t_counts AS (
  SELECT taskid, category_id,
    count(CASE WHEN kind = 0 THEN 1 END) AS click_count,
    count(CASE WHEN kind = 1 THEN 1 END) AS order_count,
    count(CASE WHEN kind = 2 THEN 1 END) AS pay_count
  FROM t_events
  GROUP BY taskid, category_id
),
t_top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY taskid ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id ASC) AS category_rank FROM t_counts
  ) WHERE category_rank <= 10
),
t_clicks AS (
  SELECT taskid, click_category_id AS category_id, session_id, count(*) AS click_count
  FROM details WHERE click_category_id IS NOT NULL
  GROUP BY taskid, click_category_id, session_id
),
t_top_sessions AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.taskid, c.category_id ORDER BY c.click_count DESC, c.session_id) AS rn
    FROM t_clicks c JOIN t_top t ON c.taskid = t.taskid AND c.category_id = t.category_id
  ) WHERE rn <= 10
),
t_started AS (
  SELECT *, CAST(start_time AS DATE) AS start_date, hour(start_time) AS start_hour
  FROM selected WHERE start_time IS NOT NULL
),
t_hourly AS (
  SELECT taskid, start_date, start_hour, count(*) AS hour_count FROM t_started GROUP BY ALL
),
t_quotas AS (
  SELECT h.taskid, h.start_date, h.start_hour, h.hour_count,
    sum(h.hour_count) OVER (PARTITION BY h.taskid, h.start_date)::BIGINT AS day_count,
    (100 // d.days)::BIGINT AS per_day,
    least(h.hour_count, (h.hour_count * (100 // d.days)) // sum(h.hour_count) OVER (PARTITION BY h.taskid, h.start_date))::BIGINT AS quota
  FROM t_hourly h JOIN (SELECT taskid, count(DISTINCT start_date) AS days FROM t_hourly GROUP BY taskid) d ON h.taskid = d.taskid
),
t_sample AS (
  SELECT * FROM (
    SELECT s.*, q.quota,
      row_number() OVER (PARTITION BY s.taskid, s.start_date, s.start_hour ORDER BY md5('42:' || s.session_id), s.session_id) AS rn
    FROM t_started s JOIN t_quotas q ON s.taskid = q.taskid AND s.start_date = q.start_date AND s.start_hour = q.start_hour
  ) WHERE rn <= quota
)
