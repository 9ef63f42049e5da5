WITH stored AS (
    SELECT 'usage_cost' AS table_name, user_id, period, [utc_date, model, wallet_type] AS key, currency AS unit,
           value::DECIMAL(38, 12) AS value
    FROM merged_costs WHERE day IS NOT NULL
    UNION ALL
    SELECT 'usage_amount', user_id, period, [utc_date, model, api_key_name, type], type, value::DECIMAL(38, 12)
    FROM merged_amounts WHERE day IS NOT NULL
), listed AS (
    SELECT 'usage_cost' AS table_name, user_id, period, [utc_date, model, wallet_type] AS key,
           file_id, downloaded_at, record_id
    FROM accepted_costs WHERE day IS NOT NULL
    UNION ALL
    SELECT 'usage_amount', user_id, period, [utc_date, model, api_key_name, type], file_id, downloaded_at, record_id
    FROM accepted_amounts WHERE day IS NOT NULL
), latest AS (
    SELECT table_name, user_id, period, last(file_id ORDER BY downloaded_at, record_id) AS latest_file_id
    FROM listed GROUP BY ALL
), judged AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM listed
        WHERE listed.table_name = stored.table_name AND listed.user_id = stored.user_id
          AND listed.key = stored.key AND listed.file_id = latest.latest_file_id
    ) AS is_withdrawn
    FROM stored JOIN latest USING (table_name, user_id, period)
)
SELECT table_name, user_id, period, unit, latest_file_id, count(*) FILTER (is_withdrawn) AS withdrawn_rows,
       (sum(value) FILTER (is_withdrawn))::DOUBLE AS withdrawn_total, sum(value)::DOUBLE AS stored_total
FROM judged GROUP BY ALL HAVING withdrawn_rows > 0
