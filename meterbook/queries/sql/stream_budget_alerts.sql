WITH moments AS (
    SELECT DISTINCT user_id, period, downloaded_at AS moment FROM complete_costs
), counting AS (
    SELECT * FROM moments JOIN complete_costs USING (user_id, period)
    WHERE downloaded_at <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, user_id, utc_date, model, wallet_type
                               ORDER BY downloaded_at DESC, record_id DESC) = 1
), spends AS (
    SELECT user_id, period, currency, moment, sum(value) AS spent FROM counting GROUP BY ALL
)
SELECT user_id, period, currency, budget, min(moment) AS reached_at, arg_min(spent, moment)::DOUBLE AS spend
FROM spends JOIN (VALUES (10), (100), (1000)) budgets(budget) ON spent >= budget
GROUP BY ALL
