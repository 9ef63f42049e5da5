SELECT user_id, utc_date, model, api_key_name,
       (sum(value) FILTER (type = 'input_cache_hit_tokens'))::DOUBLE AS hit_tokens,
       (sum(value) FILTER (type = 'input_cache_miss_tokens'))::DOUBLE AS miss_tokens,
       (sum(value) FILTER (type = 'output_tokens'))::DOUBLE AS output_tokens,
       (sum(value) FILTER (type = 'request_count'))::DOUBLE AS requests,
       (count(*) FILTER (type NOT IN ('input_cache_hit_tokens', 'input_cache_miss_tokens', 'output_tokens',
                                      'request_count')))::INTEGER AS other_types
FROM amounts GROUP BY ALL
