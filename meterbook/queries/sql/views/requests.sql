-- Report requests in which every parameter that does not apply is null.
SELECT request_id, route, group_by,
       if(regexp_full_match(date_from, '\d{4}-\d{2}-\d{2}'), date_from, NULL) AS date_from,
       if(regexp_full_match(date_to, '\d{4}-\d{2}-\d{2}'), date_to, NULL) AS date_to,
       if(regexp_full_match(utc_date, '\d{4}-\d{2}-\d{2}'), utc_date, NULL) AS utc_date,
       nullif(user_id, '') AS user_id, nullif(model, '') AS model, nullif(currency, '') AS currency,
       nullif(api_key_name, '') AS api_key_name, nullif(type, '') AS type,
       least(greatest(coalesce(try_cast(regexp_extract(page_limit, '^[ \t-\r]*([+-]?\d+)', 1) AS DOUBLE), 50), 1), 500)
           AS page_limit,
       greatest(coalesce(try_cast(regexp_extract(page_offset, '^[ \t-\r]*([+-]?\d+)', 1) AS DOUBLE), 0), 0)
           AS page_offset
FROM report_requests
