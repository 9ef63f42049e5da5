WITH sightings AS (
    SELECT 'usage_cost' AS table_name, utc_date, [user_id, model, wallet_type] AS key, true AS is_old
    FROM old_costs WHERE status = 'migrated'
    UNION ALL
    SELECT 'usage_cost', utc_date, [user_id, model, wallet_type], false FROM accepted_costs
    UNION ALL
    SELECT 'usage_amount', utc_date, [user_id, model, api_key_name, type], true
    FROM old_amounts WHERE status = 'migrated'
    UNION ALL
    SELECT 'usage_amount', utc_date, [user_id, model, api_key_name, type], false FROM accepted_amounts
), keys AS (
    SELECT table_name, utc_date, key, bool_or(is_old) AS was_old, bool_or(NOT is_old) AS is_new
    FROM sightings GROUP BY ALL
)
SELECT table_name, left(utc_date, 7) AS period,
       count(*) FILTER (NOT is_new) AS kept_rows,
       count(*) FILTER (was_old AND is_new) AS replaced_rows,
       count(*) FILTER (NOT was_old) AS added_rows
FROM keys GROUP BY ALL
