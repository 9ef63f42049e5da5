SELECT user_id, utc_date, model, wallet_type, cost, currency FROM merged_costs
