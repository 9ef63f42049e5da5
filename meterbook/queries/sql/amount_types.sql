SELECT DISTINCT type FROM usage_amount
