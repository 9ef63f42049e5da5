SELECT *, count(*) OVER () AS total FROM usage_cost WHERE utc_date = '2026-05-06'
