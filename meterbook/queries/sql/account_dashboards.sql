SELECT user_id, 'date_range' AS section, 'min_date' AS item, min(utc_date) AS text_value,
       NULL::DOUBLE AS number_value
FROM stored_rows GROUP BY user_id
UNION ALL SELECT user_id, 'date_range', 'max_date', max(utc_date), NULL FROM stored_rows GROUP BY user_id
UNION ALL SELECT user_id, 'total_cost_by_currency', currency, NULL, sum(value)::DOUBLE
          FROM costs GROUP BY user_id, currency
UNION ALL SELECT user_id, 'amount_by_type', type, NULL, sum(value)::DOUBLE FROM amounts GROUP BY user_id, type
UNION ALL SELECT user_id, 'cache_tokens', type, NULL, sum(value)::DOUBLE FROM amounts
          WHERE type IN ('input_cache_hit_tokens', 'input_cache_miss_tokens') GROUP BY user_id, type
UNION ALL SELECT user_id, 'row_counts', 'usage_cost', NULL, count(*) FILTER (table_name = 'usage_cost')
          FROM stored_rows GROUP BY user_id
UNION ALL SELECT user_id, 'row_counts', 'usage_amount', NULL, count(*) FILTER (table_name = 'usage_amount')
          FROM stored_rows GROUP BY user_id
