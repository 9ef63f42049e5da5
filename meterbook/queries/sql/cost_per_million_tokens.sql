SELECT left(utc_date, 7) AS period, model, currency, sum(bill)::DOUBLE AS total_cost,
       sum(tokens)::DOUBLE AS total_tokens, sum(bill)::DOUBLE / sum(tokens)::DOUBLE * 1e6 AS cost_per_million
FROM (SELECT user_id, utc_date, model, sum(value) AS bill, min(currency) AS currency
      FROM costs GROUP BY ALL HAVING count(DISTINCT costs.currency) = 1)
JOIN (SELECT user_id, utc_date, model, sum(value) AS tokens
      FROM amounts WHERE ends_with(type, '_tokens') GROUP BY ALL HAVING sum(value) > 0)
USING (user_id, utc_date, model)
GROUP BY ALL
