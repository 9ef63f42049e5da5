SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY utc_date DESC, type, user_id, model, api_key_name) AS row_no,
       user_id, utc_date, model, api_key_name, api_key, type, price, amount
FROM amount_matches WHERE route = '/amount'
QUALIFY row_no BETWEEN page_offset + 1 AND page_offset + page_limit
