-- The usage records of files without an incomplete record.
SELECT * FROM complete_amounts
WHERE file_id NOT IN (SELECT file_id FROM amount_records
                      WHERE user_id IS NULL OR utc_date IS NULL OR model IS NULL)
