-- Expected result of daily_session_stats, in DuckDB SQL over the raw tables.
WITH {session_actions},
sessions AS (
  SELECT session_id,
    min(user_id) AS user_id,
    coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword IS NOT NULL))), []::VARCHAR[]) AS search_keywords,
    coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
    min(action_time) AS start_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length,
    count(*) AS step_length
  FROM acts
  GROUP BY session_id
),
enriched AS (
  SELECT s.session_id, s.user_id, s.search_keywords, s.click_category_ids, s.start_time, s.visit_length, s.step_length, u.age, u.professional, u.city, u.sex
  FROM sessions s JOIN user_info u ON s.user_id = u.user_id
),
started AS (SELECT *, CAST(start_time AS DATE) AS start_date FROM enriched WHERE start_time IS NOT NULL)
SELECT start_date, n AS session_count,
  CASE WHEN n > 0 THEN ((200 * v_1s_3s + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_1s_3s_ratio,
  CASE WHEN n > 0 THEN ((200 * v_4s_6s + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_4s_6s_ratio,
  CASE WHEN n > 0 THEN ((200 * v_7s_9s + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_7s_9s_ratio,
  CASE WHEN n > 0 THEN ((200 * v_10s_30s + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_10s_30s_ratio,
  CASE WHEN n > 0 THEN ((200 * v_30s_60s + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_30s_60s_ratio,
  CASE WHEN n > 0 THEN ((200 * v_1m_3m + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_1m_3m_ratio,
  CASE WHEN n > 0 THEN ((200 * v_3m_10m + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_3m_10m_ratio,
  CASE WHEN n > 0 THEN ((200 * v_10m_30m + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_10m_30m_ratio,
  CASE WHEN n > 0 THEN ((200 * v_30m + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS visit_length_30m_ratio,
  CASE WHEN n > 0 THEN ((200 * s_1_3 + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS step_length_1_3_ratio,
  CASE WHEN n > 0 THEN ((200 * s_4_6 + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS step_length_4_6_ratio,
  CASE WHEN n > 0 THEN ((200 * s_7_9 + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS step_length_7_9_ratio,
  CASE WHEN n > 0 THEN ((200 * s_10_30 + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS step_length_10_30_ratio,
  CASE WHEN n > 0 THEN ((200 * s_30_60 + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS step_length_30_60_ratio,
  CASE WHEN n > 0 THEN ((200 * s_60 + n) // (2 * n)) / 100.0 ELSE 0.0 END::DOUBLE AS step_length_60_ratio
FROM (
  SELECT start_date, count(*) AS n,
    count(CASE WHEN visit_length BETWEEN 1 AND 3 THEN 1 END) AS v_1s_3s,
    count(CASE WHEN visit_length BETWEEN 4 AND 6 THEN 1 END) AS v_4s_6s,
    count(CASE WHEN visit_length BETWEEN 7 AND 9 THEN 1 END) AS v_7s_9s,
    count(CASE WHEN visit_length BETWEEN 10 AND 30 THEN 1 END) AS v_10s_30s,
    count(CASE WHEN visit_length BETWEEN 31 AND 60 THEN 1 END) AS v_30s_60s,
    count(CASE WHEN visit_length BETWEEN 61 AND 180 THEN 1 END) AS v_1m_3m,
    count(CASE WHEN visit_length BETWEEN 181 AND 600 THEN 1 END) AS v_3m_10m,
    count(CASE WHEN visit_length BETWEEN 601 AND 1800 THEN 1 END) AS v_10m_30m,
    count(CASE WHEN visit_length >= 1801 THEN 1 END) AS v_30m,
    count(CASE WHEN step_length BETWEEN 1 AND 3 THEN 1 END) AS s_1_3,
    count(CASE WHEN step_length BETWEEN 4 AND 6 THEN 1 END) AS s_4_6,
    count(CASE WHEN step_length BETWEEN 7 AND 9 THEN 1 END) AS s_7_9,
    count(CASE WHEN step_length BETWEEN 10 AND 30 THEN 1 END) AS s_10_30,
    count(CASE WHEN step_length BETWEEN 31 AND 60 THEN 1 END) AS s_30_60,
    count(CASE WHEN step_length >= 61 THEN 1 END) AS s_60
  FROM started
  GROUP BY start_date
) c
