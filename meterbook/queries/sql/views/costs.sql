-- Cost rows with the value of their number text and, if their date is a real one, that day.
SELECT *, left(utc_date, 7) AS period,
       coalesce(try_cast(regexp_extract(cost, '^[ \t-\r]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1)
                         AS DECIMAL(38, 12)), 0) AS value,
       if(regexp_full_match(utc_date, '\d{4}-\d{2}-\d{2}'), try_cast(utc_date AS DATE), NULL) AS day
FROM usage_cost
