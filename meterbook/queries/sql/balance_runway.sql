WITH latest AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS read_on FROM readings
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1
), rates AS (
    SELECT user_id, currency, fetched_at, balance::DOUBLE AS balance,
           (SELECT coalesce(sum(day_cost), 0) FROM daily_costs d
            WHERE d.user_id = l.user_id AND d.currency = l.currency
              AND d.day BETWEEN l.read_on - 30 AND l.read_on - 1)::DOUBLE / 30 AS daily_cost
    FROM latest l
)
SELECT *, CASE WHEN balance <= 0 THEN 0 WHEN daily_cost > 0 THEN balance / daily_cost END AS days_left FROM rates
