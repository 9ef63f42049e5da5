WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(api_key, '') AS secret FROM usage_amount
), reachable(origin, user_id) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT r.origin, b.user_id FROM reachable r JOIN uses a ON a.user_id = r.user_id JOIN uses b USING (secret)
)
SELECT origin AS user_id, min(r.user_id) AS group_id, count(DISTINCT r.user_id) AS group_size
FROM reachable r GROUP BY origin
