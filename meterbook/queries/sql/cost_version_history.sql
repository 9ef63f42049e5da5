WITH starts AS (
    SELECT * FROM accepted_costs
    WINDOW history AS (PARTITION BY user_id, utc_date, model, wallet_type ORDER BY downloaded_at, record_id)
    QUALIFY cost IS DISTINCT FROM lag(cost) OVER history OR currency IS DISTINCT FROM lag(currency) OVER history
)
SELECT user_id, utc_date, model, wallet_type, (row_number() OVER versions)::INTEGER AS version_no, cost, currency,
       downloaded_at AS valid_from, lead(downloaded_at) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY user_id, utc_date, model, wallet_type ORDER BY downloaded_at, record_id)
