SELECT currency, period, model, wallet_type, sum(value)::DOUBLE AS total_cost, count(*) AS row_count,
       count(DISTINCT user_id) AS account_count
FROM costs GROUP BY currency, CUBE (period, model, wallet_type)
