SELECT utc_date, currency, count(*) AS row_count, sum(value)::DOUBLE AS total_cost
FROM (SELECT * FROM complete_costs
      QUALIFY row_number() OVER (PARTITION BY user_id, utc_date, model, wallet_type
                                 ORDER BY downloaded_at DESC, record_id DESC) = 1)
GROUP BY ALL
