-- The accepted monthly result records of the standard months.
SELECT * EXCLUDE (reason) FROM {{roi_records}} WHERE reason IS NULL AND month BETWEEN '2024-10' AND '2025-05'
