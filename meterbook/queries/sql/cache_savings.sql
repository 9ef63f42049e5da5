SELECT h.user_id, h.period, h.model, sum(h.value)::DOUBLE AS hit_tokens,
       coalesce(sum(h.value * (m.unit_price - h.unit_price)), 0)::DOUBLE AS saved,
       count(*) FILTER (m.type IS NULL) AS unpriced_rows
FROM amounts h
LEFT JOIN (SELECT *, true AS is_priced FROM amounts WHERE type = 'input_cache_miss_tokens' AND unit_price > 0) m
       ON m.user_id = h.user_id AND m.utc_date = h.utc_date AND m.model = h.model
      AND m.api_key_name = h.api_key_name AND m.is_priced = (h.unit_price > 0)
WHERE h.type = 'input_cache_hit_tokens' GROUP BY ALL
