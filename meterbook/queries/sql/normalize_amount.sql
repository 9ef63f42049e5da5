SELECT record_id, user_id, utc_date, model, api_key_name, api_key, type, price, amount FROM complete_amounts
