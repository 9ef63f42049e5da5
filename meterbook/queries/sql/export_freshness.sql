SELECT user_id, period, count(DISTINCT file_id) AS file_count, max(utc_date) AS last_date,
       max(downloaded_at) AS last_downloaded_at,
       max(downloaded_at) AT TIME ZONE 'UTC' < (period || '-01')::DATE + INTERVAL 1 MONTH AS needs_download
FROM accepted_costs
WHERE regexp_full_match(utc_date, '\d{4}-\d{2}-\d{2}') AND try_cast(utc_date AS DATE) IS NOT NULL
GROUP BY user_id, period
