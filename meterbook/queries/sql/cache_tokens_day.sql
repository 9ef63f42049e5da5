SELECT utc_date, type, sum(value)::DOUBLE AS total_amount FROM amounts
WHERE type IN ('input_cache_hit_tokens', 'input_cache_miss_tokens') GROUP BY ALL
