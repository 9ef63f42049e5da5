WITH flags AS (
    SELECT response_id, user_id, fetched_at, (body ->> '$.is_available') = 'true' AS available
    FROM answers WHERE json_type(body, '$.is_available') = 'BOOLEAN'
), placed AS (
    SELECT *, row_number() OVER account AS place, lead(fetched_at) OVER account AS next_at,
           row_number() OVER (PARTITION BY user_id, available ORDER BY fetched_at, response_id) AS nth_alike
    FROM flags WINDOW account AS (PARTITION BY user_id ORDER BY fetched_at, response_id)
)
SELECT arg_min(response_id, place) AS first_response_id, user_id, min(fetched_at) AS started_at,
       arg_max_null(next_at, place) AS ended_at, count(*) AS response_count
FROM placed WHERE NOT available GROUP BY user_id, place - nth_alike
