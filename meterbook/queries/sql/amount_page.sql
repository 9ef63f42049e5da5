SELECT row_number() OVER (ORDER BY utc_date DESC, type, user_id, model, api_key_name) AS row_no,
       *, count(*) OVER () AS total
FROM usage_amount
WHERE utc_date BETWEEN '2026-05-01' AND '2026-05-31'
QUALIFY row_no <= 500
