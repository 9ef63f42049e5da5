-- The distinct successful balance responses; the body is null unless it is valid JSON.
SELECT DISTINCT response_id, user_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
FROM balance_responses
WHERE http_status BETWEEN 200 AND 299
