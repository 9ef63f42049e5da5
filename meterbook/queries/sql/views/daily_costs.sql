-- Spend per account, currency and real day.
SELECT user_id, currency, day, sum(value) AS day_cost FROM costs WHERE day IS NOT NULL GROUP BY ALL
