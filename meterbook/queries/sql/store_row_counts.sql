SELECT (SELECT count(*) FROM usage_cost) AS cost_rows, (SELECT count(*) FROM usage_amount) AS amount_rows
