-- The raw snapshot of the trade exports.
SELECT DISTINCT * EXCLUDE (chunk_start) FROM {{trade_export_rows: chunk_start BETWEEN '2024-08-01' AND '2025-05-31'}}
