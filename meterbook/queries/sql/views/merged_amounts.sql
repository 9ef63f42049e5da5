-- The amount table after importing all usage records.
SELECT * FROM (SELECT * FROM amounts UNION ALL BY NAME SELECT * FROM accepted_amounts)
QUALIFY row_number() OVER (PARTITION BY user_id, utc_date, model, api_key_name, type
                           ORDER BY downloaded_at DESC NULLS LAST, record_id DESC) = 1
