-- Every pair of a cost listing or summary request and a row that it selects.
SELECT r.request_id, r.route, r.group_by, r.page_limit, r.page_offset, c.*
FROM requests r
JOIN costs c
  ON coalesce(c.user_id = r.user_id, true) AND coalesce(c.model = r.model, true)
 AND coalesce(c.currency = r.currency, true)
 AND coalesce(c.utc_date >= r.date_from, true) AND coalesce(c.utc_date <= r.date_to, true)
WHERE r.route IN ('/cost', '/cost/summary')
