-- The rows of both tables in one layout.
SELECT 'usage_cost' AS table_name, * FROM usage_cost
UNION ALL BY NAME
SELECT 'usage_amount' AS table_name, * FROM usage_amount
