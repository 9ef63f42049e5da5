WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, api_key_name AS name, nullif(api_key, '') AS secret
    FROM usage_amount WHERE api_key_name <> ''
), reachable(user_id, origin, name) AS (
    SELECT user_id, name, name FROM uses
    UNION
    SELECT r.user_id, r.origin, b.name
    FROM reachable r
    JOIN uses a ON a.user_id = r.user_id AND a.name = r.name
    JOIN uses b ON b.user_id = a.user_id AND b.secret = a.secret
)
SELECT user_id, origin AS api_key_name, min(name) AS lineage, count(DISTINCT name) AS name_count,
       count(DISTINCT secret) AS secret_count
FROM reachable JOIN uses USING (user_id, name) GROUP BY ALL
