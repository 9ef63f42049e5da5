WITH incoming AS (
    SELECT * FROM accepted_amounts
    QUALIFY row_number() OVER (PARTITION BY user_id, utc_date, model, api_key_name, type
                               ORDER BY downloaded_at DESC, record_id DESC) = 1
), fates AS (
    SELECT utc_date,
           CASE WHEN s.user_id IS NULL THEN 'inserted' WHEN i.user_id IS NULL THEN 'untouched'
                WHEN i.api_key IS DISTINCT FROM s.api_key OR i.price IS DISTINCT FROM s.price
                     OR i.amount IS DISTINCT FROM s.amount THEN 'updated' ELSE 'unchanged' END AS fate
    FROM incoming i FULL JOIN usage_amount s USING (user_id, utc_date, model, api_key_name, type)
)
SELECT left(utc_date, 7) AS period,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'updated') AS updated,
       count(*) FILTER (fate = 'unchanged') AS unchanged, count(*) FILTER (fate = 'untouched') AS untouched
FROM fates GROUP BY ALL
