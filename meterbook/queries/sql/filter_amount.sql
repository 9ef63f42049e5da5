SELECT * FROM usage_amount
WHERE utc_date >= '2026-03-01' AND api_key_name = 'prod' AND type = 'input_cache_miss_tokens'
