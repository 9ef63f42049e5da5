SELECT user_id, period, model, 'cost' AS kind, currency AS unit, sum(value)::DOUBLE AS total,
       count(DISTINCT day)::INTEGER AS active_days
FROM costs WHERE day IS NOT NULL GROUP BY ALL
UNION ALL
SELECT user_id, period, model, 'usage', type, sum(value)::DOUBLE, count(DISTINCT day)::INTEGER
FROM amounts WHERE day IS NOT NULL GROUP BY ALL
