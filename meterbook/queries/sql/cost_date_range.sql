SELECT min(utc_date) AS min_date, max(utc_date) AS max_date FROM usage_cost
