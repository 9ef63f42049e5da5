SELECT 'date_range' AS section, 'min_date' AS item, min(utc_date) AS text_value, NULL::DOUBLE AS number_value
FROM stored_rows
UNION ALL SELECT 'date_range', 'max_date', max(utc_date), NULL FROM stored_rows
UNION ALL SELECT 'total_cost_by_currency', currency, NULL, sum(value)::DOUBLE FROM costs GROUP BY currency
UNION ALL SELECT 'amount_by_type', type, NULL, sum(value)::DOUBLE FROM amounts GROUP BY type
UNION ALL SELECT 'cache_tokens', type, NULL, sum(value)::DOUBLE FROM amounts
          WHERE type IN ('input_cache_hit_tokens', 'input_cache_miss_tokens') GROUP BY type
UNION ALL SELECT 'row_counts', 'usage_cost', NULL, count(*) FROM usage_cost
UNION ALL SELECT 'row_counts', 'usage_amount', NULL, count(*) FROM usage_amount
