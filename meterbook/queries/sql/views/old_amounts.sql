-- The old usage rows in the current columns, with what a migration makes of each.
SELECT * EXCLUDE (has_null),
       CASE WHEN has_null THEN 'null_field'
            WHEN count(*) OVER (PARTITION BY user_id, utc_date, model, api_key_name, type) > 1
            THEN 'duplicate_key' ELSE 'migrated' END AS status
FROM (SELECT row_id, user_id, utc_date, model, coalesce(api_key_name, '') AS api_key_name,
             coalesce(api_key, api_key_masked) AS api_key, type, price, amount,
             user_id || utc_date || model || type IS NULL AS has_null
      FROM legacy_amount)
