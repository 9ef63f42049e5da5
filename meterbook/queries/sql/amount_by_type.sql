SELECT type, sum(value)::DOUBLE AS total_amount FROM amounts GROUP BY ALL
