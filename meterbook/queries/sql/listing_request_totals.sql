WITH counts AS (
    SELECT request_id, count(*) AS matches FROM cost_matches WHERE route = '/cost' GROUP BY ALL
    UNION ALL
    SELECT request_id, count(*) FROM amount_matches WHERE route = '/amount' GROUP BY ALL
    UNION ALL
    SELECT request_id, count(*) FROM requests JOIN usage_cost USING (utc_date)
    WHERE route = '/cost/day' GROUP BY ALL
)
SELECT request_id, if(route = '/cost/day' AND utc_date IS NULL, 'invalid_date', 'ok') AS status,
       if(status = 'ok', coalesce(matches, 0), NULL) AS total
FROM requests LEFT JOIN counts USING (request_id)
WHERE route IN ('/cost', '/amount', '/cost/day')
