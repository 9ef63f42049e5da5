SELECT utc_date AS period, currency, sum(value)::DOUBLE AS total_cost FROM costs GROUP BY utc_date, currency
