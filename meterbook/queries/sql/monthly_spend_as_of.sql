WITH dates AS (
    SELECT DATE '2026-06-01' + 7 * week::INTEGER AS as_of FROM range(6) weeks(week)
), known AS (
    SELECT * FROM dates
    JOIN (SELECT * FROM costs UNION ALL BY NAME SELECT * FROM accepted_costs)
      ON coalesce(downloaded_at AT TIME ZONE 'UTC' < as_of, true)
    QUALIFY row_number() OVER (PARTITION BY as_of, user_id, utc_date, model, wallet_type
                               ORDER BY downloaded_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT as_of, period, currency, count(*) AS row_count, sum(value)::DOUBLE AS total_cost FROM known GROUP BY ALL
