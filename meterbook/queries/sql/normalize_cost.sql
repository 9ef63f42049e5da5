SELECT record_id, user_id, utc_date, model, wallet_type, cost, currency FROM complete_costs
