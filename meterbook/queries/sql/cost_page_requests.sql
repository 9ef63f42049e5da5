SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY utc_date DESC, model, user_id, wallet_type) AS row_no,
       user_id, utc_date, model, wallet_type, cost, currency
FROM cost_matches WHERE route = '/cost'
QUALIFY row_no BETWEEN page_offset + 1 AND page_offset + page_limit
