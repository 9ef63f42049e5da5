WITH dated AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY user_id, api_key_name ORDER BY day))::INTEGER AS streak
    FROM amounts WHERE day IS NOT NULL
), streaks AS (
    SELECT user_id, api_key_name, streak, count(DISTINCT day) AS streak_days FROM dated GROUP BY ALL
)
SELECT user_id, api_key_name, min(utc_date) AS first_date, max(utc_date) AS last_date,
       count(DISTINCT day)::INTEGER AS active_days, max(streak_days)::INTEGER AS longest_streak,
       count(DISTINCT model)::INTEGER AS model_count,
       count(DISTINCT nullif(api_key, ''))::INTEGER AS secret_count,
       ((SELECT max(day) FROM dated) - max(day))::INTEGER AS idle_days
FROM dated JOIN streaks USING (user_id, api_key_name, streak) GROUP BY user_id, api_key_name
