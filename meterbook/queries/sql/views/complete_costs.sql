-- Cost records that have every required field, with the store's defaults.
SELECT * REPLACE (coalesce(cost, '') AS cost, coalesce(currency, '') AS currency),
       left(utc_date, 7) AS period,
       coalesce(try_cast(regexp_extract(cost, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1)
                         AS DECIMAL(38, 12)), 0) AS value,
       if(regexp_full_match(utc_date, '\d{4}-\d{2}-\d{2}'), try_cast(utc_date AS DATE), NULL) AS day
FROM cost_records
WHERE user_id IS NOT NULL AND utc_date IS NOT NULL AND model IS NOT NULL AND wallet_type IS NOT NULL
