SELECT user_id, response_count, coalesce(reading_count, 0) AS reading_count, balance::DOUBLE AS balance,
       currency, fetched_at
FROM (SELECT user_id, count(DISTINCT response_id) AS response_count FROM balance_responses GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY user_id) AS reading_count FROM readings
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1)
USING (user_id)
