SELECT user_id, utc_date, model, min(cost_at) AS first_cost_at, min(usage_at) AS first_usage_at,
       CASE WHEN min(usage_at) IS NULL THEN 'cost_only' WHEN min(cost_at) IS NULL THEN 'usage_only'
            WHEN abs(epoch_us(min(cost_at)) - epoch_us(min(usage_at))) <= 3600e6 THEN 'paired'
            ELSE 'delayed' END AS status
FROM (SELECT user_id, utc_date, model, downloaded_at AS cost_at FROM cost_records
      UNION ALL BY NAME
      SELECT user_id, utc_date, model, downloaded_at AS usage_at FROM amount_records)
WHERE user_id IS NOT NULL AND utc_date IS NOT NULL AND model IS NOT NULL
GROUP BY user_id, utc_date, model
