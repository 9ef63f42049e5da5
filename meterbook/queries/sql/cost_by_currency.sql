SELECT currency, sum(value)::DOUBLE AS total_cost FROM costs GROUP BY ALL
