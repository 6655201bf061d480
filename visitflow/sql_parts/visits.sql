{session_actions},
paused AS (
  SELECT session_id, action_time,
    coalesce(date_diff('second', lag(action_time) OVER w, action_time) <= 1800, false) AS goes_on
  FROM acts WHERE action_time IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time)
),
numbered AS (
  SELECT session_id, action_time,
    count(*) FILTER (WHERE NOT goes_on) OVER (PARTITION BY session_id ORDER BY action_time) AS visit_number
  FROM paused
),
visits AS (
  SELECT session_id, visit_number, min(action_time) AS start_time, max(action_time) AS end_time,
    date_diff('second', min(action_time), max(action_time)) AS visit_length, count(*) AS step_length
  FROM numbered GROUP BY session_id, visit_number
)
