SELECT row_number() OVER (ORDER BY utc_date DESC, model, user_id, wallet_type) AS row_no,
       *, count(*) OVER () AS total
FROM usage_cost
WHERE utc_date BETWEEN '2026-05-01' AND '2026-05-31'
QUALIFY row_no BETWEEN 51 AND 100
