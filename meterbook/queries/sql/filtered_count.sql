SELECT 'usage_cost' AS table_name, count(*) AS total
FROM usage_cost WHERE utc_date BETWEEN '2026-05-01' AND '2026-05-31'
UNION ALL
SELECT 'usage_amount', count(*) FROM usage_amount WHERE utc_date BETWEEN '2026-05-01' AND '2026-05-31'
