WITH days AS (
    SELECT user_id, model, type, utc_date, max(unit_price) AS day_price
    FROM amounts WHERE day IS NOT NULL AND unit_price > 0 GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, model, type ORDER BY utc_date)
              - row_number() OVER (PARTITION BY user_id, model, type, day_price ORDER BY utc_date) AS run
    FROM days
)
SELECT user_id, model, type,
       (row_number() OVER (PARTITION BY user_id, model, type ORDER BY min(utc_date)))::INTEGER AS span_no,
       day_price::DOUBLE AS unit_price, min(utc_date) AS first_date, max(utc_date) AS last_date,
       count(*)::INTEGER AS priced_days
FROM runs GROUP BY user_id, model, type, day_price, run
