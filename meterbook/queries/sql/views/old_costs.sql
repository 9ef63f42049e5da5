-- The old cost rows in the current columns, with what a migration makes of each.
SELECT * EXCLUDE (has_null),
       CASE WHEN has_null THEN 'null_field'
            WHEN count(*) OVER (PARTITION BY has_null, user_id, utc_date, model, wallet_type) > 1
            THEN 'duplicate_key' ELSE 'migrated' END AS status
FROM (SELECT row_id, user_id, utc_date, model, wallet_type, cost, currency,
             user_id || utc_date || model || wallet_type || cost || currency IS NULL AS has_null
      FROM legacy_cost)
