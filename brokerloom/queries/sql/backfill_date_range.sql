-- The facts of the first downloads, with those of one quarter taken from all downloads instead.
WITH raw_deposits AS (
    SELECT DISTINCT NULL AS row_id, * EXCLUDE (chunk_start)
    FROM (
        SELECT 1 AS batch_no, *
        FROM {{deposit_export_rows: attempt = 1 AND chunk_start BETWEEN '2024-08-01' AND '2025-05-31'}}
        UNION ALL
        SELECT 2, * FROM {{deposit_export_rows: chunk_start <= '2025-03-31' AND chunk_end >= '2025-01-01'}}
    )
), raw_trades AS (
    SELECT DISTINCT NULL AS row_id, * EXCLUDE (chunk_start)
    FROM (
        SELECT 1 AS batch_no, *
        FROM {{trade_export_rows: attempt = 1 AND chunk_start BETWEEN '2024-08-01' AND '2025-05-31'}}
        UNION ALL
        SELECT 2, * FROM {{trade_export_rows: chunk_start <= '2025-03-31' AND chunk_end >= '2025-01-01'}}
    )
), facts AS (
    SELECT 'deposits' AS table_name, transaction_id AS record_id, user_id, transaction_created AS event_time,
           transaction_amount AS amount, batch_no, sound
    FROM {{typed_deposits: raw_deposits}}
    UNION ALL
    SELECT 'trades', position_id, user_id, position_created, gross_pnl, batch_no, sound
    FROM {{typed_trades: raw_trades}}
)
SELECT * EXCLUDE (batch_no, sound)
FROM facts
WHERE sound AND batch_no = if(event_time::DATE BETWEEN '2025-01-01' AND '2025-03-31', 2, 1)
