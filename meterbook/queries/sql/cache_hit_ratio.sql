SELECT user_id, api_key_name, period, hits::DOUBLE AS hit_tokens, (tokens - hits)::DOUBLE AS miss_tokens,
       CASE WHEN tokens > 0 THEN hits::DOUBLE / tokens::DOUBLE END AS hit_ratio,
       CASE WHEN sum(tokens) OVER account > 0
            THEN (sum(hits) OVER account)::DOUBLE / (sum(tokens) OVER account)::DOUBLE END AS account_hit_ratio
FROM (SELECT user_id, api_key_name, period, sum(if(type = 'input_cache_hit_tokens', value, 0)) AS hits,
             sum(value) AS tokens
      FROM amounts WHERE type IN ('input_cache_hit_tokens', 'input_cache_miss_tokens') GROUP BY ALL)
WINDOW account AS (PARTITION BY user_id, period)
