SELECT * FROM stored_rows WHERE utc_date BETWEEN '2026-01-15' AND '2026-05-15'
