SELECT user_id, utc_date, model, api_key_name, api_key, type, price, amount
FROM (SELECT * FROM usage_amount UNION ALL BY NAME SELECT * FROM complete_amounts)
QUALIFY row_number() OVER (PARTITION BY user_id, utc_date, model, api_key_name, type
                           ORDER BY downloaded_at DESC NULLS LAST, record_id DESC) = 1
