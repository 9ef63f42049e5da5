WITH cells AS (
    SELECT 'usage_cost' AS table_name, * FROM usage_cost UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'usage_amount', * FROM usage_amount UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (cell = '') AS blank_rows, count(DISTINCT cell) AS distinct_values,
       count(*) FILTER (cell <> '' AND CASE
           WHEN column_name = 'utc_date'
           THEN NOT regexp_full_match(cell, '\d{4}-\d{2}-\d{2}') OR try_cast(cell AS DATE) IS NULL
           WHEN column_name IN ('cost', 'price', 'amount')
           THEN NOT regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') END) AS malformed_rows,
       max(length(cell))::INTEGER AS max_length
FROM cells GROUP BY ALL
