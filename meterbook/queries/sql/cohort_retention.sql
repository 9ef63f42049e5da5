WITH firsts AS (
    SELECT user_id, min(day) AS first_day, min(period) AS cohort FROM costs WHERE day IS NOT NULL GROUP BY ALL
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY ALL
)
SELECT cohort, date_diff('month', first_day, day)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_accounts, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention
FROM costs JOIN firsts USING (user_id) JOIN sizes USING (cohort)
WHERE day IS NOT NULL GROUP BY cohort, months_since, cohort_size
