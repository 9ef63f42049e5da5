-- The cost records of files without an incomplete record.
SELECT * FROM complete_costs
WHERE file_id NOT IN (SELECT file_id FROM cost_records
                      WHERE user_id IS NULL OR utc_date IS NULL OR model IS NULL OR wallet_type IS NULL)
