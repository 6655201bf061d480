-- Expected result of peak_concurrent_sessions, in DuckDB SQL over the raw tables.
-- The number of open sessions only rises when a visit or a day starts.
WITH {visits},
moments AS (
  SELECT DISTINCT start_time AS moment FROM visits
  UNION
  SELECT unnest(generate_series(date_trunc('day', start_time) + INTERVAL 1 DAY, end_time, INTERVAL 1 DAY)) FROM visits
),
opened AS (
  SELECT moment, count(*) AS open_sessions
  FROM moments JOIN visits ON moment BETWEEN start_time AND end_time
  GROUP BY moment
)
SELECT CAST(moment AS DATE) AS day, max(open_sessions) AS peak_sessions,
  min(moment) FILTER (WHERE open_sessions = most) AS peak_time
FROM (SELECT *, max(open_sessions) OVER (PARTITION BY CAST(moment AS DATE)) AS most FROM opened)
GROUP BY CAST(moment AS DATE)
