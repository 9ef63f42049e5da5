SELECT user_id, api_key_name, type, count(*) AS lost_rows, count(DISTINCT file_id) AS file_count,
       sum(value)::DOUBLE AS lost_amount
FROM (SELECT *, first_value(api_key) OVER (PARTITION BY file_id, user_id, utc_date, model, api_key_name, type
                                           ORDER BY record_id DESC) AS survivor
      FROM accepted_amounts)
WHERE api_key <> '' AND survivor <> '' AND api_key <> survivor GROUP BY ALL
