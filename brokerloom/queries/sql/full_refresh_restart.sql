-- The outline of every row that a finished refresh stores.
SELECT 'users' AS table_name, user_id AS record_id, user_id, registered AS event_time, balance AS amount
FROM {{refreshed_users}}
UNION ALL
SELECT 'deposits', transaction_id, user_id, transaction_created, transaction_amount FROM {{refreshed_deposits}}
UNION ALL
SELECT 'trades', position_id, user_id, position_created, gross_pnl FROM {{refreshed_trades}}
