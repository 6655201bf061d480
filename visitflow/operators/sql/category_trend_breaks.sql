-- Expected result of category_trend_breaks, in DuckDB SQL over the raw tables.
-- Strengths of one category differ by the fraction apart^2 / (n1 * n2) only, which is compared without rounding.
WITH {session_actions},
clicks AS (
  SELECT click_category_id AS category_id, date, count(*) AS clicks
  FROM acts WHERE click_category_id IS NOT NULL AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  GROUP BY ALL
),
days AS (SELECT unnest(generate_series(1, 30)) AS n1),
breaks AS (
  SELECT category_id, n1, 31 - n1 AS n2,
    coalesce(sum(clicks) FILTER (WHERE date < DATE '2024-03-01' + n1::INT), 0)::HUGEINT AS c1,
    coalesce(sum(clicks) FILTER (WHERE date >= DATE '2024-03-01' + n1::INT), 0)::HUGEINT AS c2
  FROM clicks, days GROUP BY category_id, n1
),
weighed AS (SELECT *, (c1 * n2 - c2 * n1) * (c1 * n2 - c2 * n1) AS above, n1 * n2 AS below FROM breaks)
SELECT category_id, (DATE '2024-03-01' + n1::INT)::DATE AS break_day, c1::DOUBLE / n1 AS daily_before, c2::DOUBLE / n2 AS daily_after,
  above::DOUBLE / (below * (c1 + c2))::DOUBLE AS strength
FROM weighed w
WHERE above > 0 AND NOT EXISTS (
  SELECT 1 FROM weighed o WHERE o.category_id = w.category_id
    AND (o.above * w.below > w.above * o.below OR (o.above * w.below = w.above * o.below AND o.n1 < w.n1))
)
