SELECT * FROM usage_amount WHERE type IN ('input_cache_hit_tokens', 'input_cache_miss_tokens')
