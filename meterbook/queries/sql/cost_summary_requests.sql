SELECT request_id, if(group_by = 'month', left(utc_date, 7), utc_date) AS period, currency,
       sum(value)::DOUBLE AS total_cost
FROM cost_matches WHERE route = '/cost/summary' GROUP BY 1, 2, 3
