SELECT * FROM usage_cost
WHERE utc_date BETWEEN '2026-02-31' AND '2026-05-31' AND model = 'chat-base' AND currency = 'CNY'
