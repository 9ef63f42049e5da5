WITH judged AS (
    SELECT 'cost' AS kind, file_id, record_id,
           CASE WHEN user_id IS NULL THEN 'user_id' WHEN utc_date IS NULL THEN 'utc_date'
                WHEN model IS NULL THEN 'model' WHEN wallet_type IS NULL THEN 'wallet_type' END AS missing
    FROM cost_records
    UNION ALL
    SELECT 'amount', file_id, record_id,
           CASE WHEN user_id IS NULL THEN 'user_id' WHEN utc_date IS NULL THEN 'utc_date'
                WHEN model IS NULL THEN 'model' END
    FROM amount_records
)
SELECT kind, file_id, count(*) AS row_count, count(missing) AS bad_rows,
       min(record_id) FILTER (missing IS NOT NULL) AS first_bad_record,
       arg_min(missing, record_id) FILTER (missing IS NOT NULL) AS missing_field,
       count(missing) = 0 AS accepted
FROM judged GROUP BY ALL
