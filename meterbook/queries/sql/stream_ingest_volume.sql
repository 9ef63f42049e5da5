SELECT date_trunc('hour', downloaded_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS record_count,
       count(*) FILTER (user_id IS NULL OR utc_date IS NULL OR model IS NULL) AS invalid_records,
       count(*) FILTER (regexp_full_match(utc_date, '\d{4}-\d{2}-\d{2}')
                        AND (downloaded_at AT TIME ZONE 'UTC')::DATE - try_cast(utc_date AS DATE) > 31)
           AS late_records
FROM amount_records GROUP BY ALL
