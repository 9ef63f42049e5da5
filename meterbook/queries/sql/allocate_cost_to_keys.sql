WITH shares AS (
    SELECT *, weight::DOUBLE / (sum(weight) OVER (PARTITION BY user_id, utc_date, model))::DOUBLE AS share
    FROM (SELECT user_id, utc_date, model, api_key_name, sum(unit_price * value) AS weight
          FROM amounts GROUP BY ALL)
    WHERE weight > 0
)
SELECT user_id, period, currency, api_key_name, sum(value::DOUBLE * coalesce(share, 1)) AS allocated_cost
FROM costs LEFT JOIN shares USING (user_id, utc_date, model) GROUP BY ALL
