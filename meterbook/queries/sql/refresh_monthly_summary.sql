SELECT user_id, period, currency, old_sum::DOUBLE AS old_total, new_sum::DOUBLE AS new_total
FROM (SELECT user_id, period, currency, sum(value) AS old_sum FROM costs GROUP BY ALL)
FULL JOIN (SELECT user_id, period, currency, sum(value) AS new_sum FROM merged_costs GROUP BY ALL)
USING (user_id, period, currency)
WHERE round(old_sum, 9) IS DISTINCT FROM round(new_sum, 9)
