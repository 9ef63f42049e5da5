-- Every pair of a usage request and a row that it selects.
SELECT r.request_id, r.route, r.group_by, r.page_limit, r.page_offset, a.*
FROM requests r
JOIN amounts a
  ON coalesce(a.user_id = r.user_id, true) AND coalesce(a.model = r.model, true)
 AND coalesce(a.api_key_name = r.api_key_name, true) AND coalesce(a.type = r.type, true)
 AND coalesce(a.utc_date >= r.date_from, true) AND coalesce(a.utc_date <= r.date_to, true)
WHERE r.route IN ('/amount', '/amount/by-type', '/amount/cache-tokens')
