-- The cost table after importing all cost records.
SELECT * FROM (SELECT * FROM costs UNION ALL BY NAME SELECT * FROM accepted_costs)
QUALIFY row_number() OVER (PARTITION BY user_id, utc_date, model, wallet_type
                           ORDER BY downloaded_at DESC NULLS LAST, record_id DESC) = 1
