-- The raw snapshot of the deposit exports.
SELECT DISTINCT * EXCLUDE (chunk_start) FROM {{deposit_export_rows: chunk_start BETWEEN '2024-08-01' AND '2025-05-31'}}
