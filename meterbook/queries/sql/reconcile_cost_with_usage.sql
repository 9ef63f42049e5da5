SELECT user_id, utc_date, model, if(currencies = 1, bill, NULL)::DOUBLE AS billed, charge::DOUBLE AS rated,
       CASE WHEN bill IS NULL THEN 'usage_only' WHEN charge IS NULL THEN 'cost_only'
            WHEN currencies > 1 THEN 'mixed_currency' WHEN abs(bill - charge) <= 0.01 THEN 'matched'
            ELSE 'different' END AS status
FROM (SELECT user_id, utc_date, model, sum(value) AS bill, count(DISTINCT currency) AS currencies
      FROM costs GROUP BY ALL)
FULL JOIN (SELECT user_id, utc_date, model, sum(unit_price * value) AS charge FROM amounts GROUP BY ALL)
USING (user_id, utc_date, model)
