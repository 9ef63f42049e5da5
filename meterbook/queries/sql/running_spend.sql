WITH calendar AS (
    SELECT user_id, currency, first_day,
           unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS usage_date
    FROM (SELECT DISTINCT user_id, currency, date_trunc('month', day)::DATE AS first_day FROM daily_costs)
)
SELECT user_id, currency, usage_date,
       sum(if(day = usage_date, day_cost, 0))::DOUBLE AS day_cost,
       sum(if(day BETWEEN first_day AND usage_date, day_cost, 0))::DOUBLE AS month_to_date,
       sum(if(day BETWEEN usage_date - 6 AND usage_date, day_cost, 0))::DOUBLE AS last_7_days
FROM calendar JOIN daily_costs USING (user_id, currency)
GROUP BY user_id, currency, usage_date
