SELECT 'usage_cost' AS table_name, user_id, currency AS unit, count(*) AS row_count, sum(value)::DOUBLE AS total
FROM merged_costs GROUP BY ALL
UNION ALL
SELECT 'usage_amount', user_id, type, count(*), sum(value)::DOUBLE FROM merged_amounts GROUP BY ALL
