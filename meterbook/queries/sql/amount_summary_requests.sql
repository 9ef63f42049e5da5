SELECT request_id, if(route = '/amount/cache-tokens' AND group_by = 'day', utc_date, 'all') AS period, type,
       sum(value)::DOUBLE AS total_amount
FROM amount_matches
WHERE route = '/amount/by-type'
   OR route = '/amount/cache-tokens' AND type IN ('input_cache_hit_tokens', 'input_cache_miss_tokens')
GROUP BY 1, 2, 3
