SELECT d.user_id, d.currency, d.day::VARCHAR AS utc_date, d.day_cost::DOUBLE AS day_cost,
       r.balance::DOUBLE AS closing_balance, r.fetched_at
FROM daily_costs d
LEFT JOIN readings r
       ON r.user_id = d.user_id AND r.currency = d.currency AND (r.fetched_at AT TIME ZONE 'UTC')::DATE <= d.day
QUALIFY row_number() OVER (PARTITION BY d.user_id, d.currency, d.day
                           ORDER BY r.fetched_at DESC, r.response_id DESC) = 1
