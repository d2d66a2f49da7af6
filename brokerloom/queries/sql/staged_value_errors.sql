-- The staged values that cannot be typed.
WITH cells AS (
    SELECT 'staged_users' AS table_name, 'id' AS rule, row_id, column_name, raw_value
    FROM staged_users UNPIVOT (raw_value FOR column_name IN (
        id, aff, deposits_count))
    UNION ALL
    SELECT 'staged_users' AS table_name, 'amount' AS rule, row_id, column_name, raw_value
    FROM staged_users UNPIVOT (raw_value FOR column_name IN (
        balance, training_balance, pnl, deposits, withdrawals))
    UNION ALL
    SELECT 'staged_users' AS table_name, 'registration' AS rule, row_id, column_name, raw_value
    FROM staged_users UNPIVOT (raw_value FOR column_name IN (
        registered))
    UNION ALL
    SELECT 'staged_deposits' AS table_name, 'id' AS rule, row_id, column_name, raw_value
    FROM staged_deposits UNPIVOT (raw_value FOR column_name IN (
        transaction_id, user_id, aff_id))
    UNION ALL
    SELECT 'staged_deposits' AS table_name, 'amount' AS rule, row_id, column_name, raw_value
    FROM staged_deposits UNPIVOT (raw_value FOR column_name IN (
        transaction_amount))
    UNION ALL
    SELECT 'staged_deposits' AS table_name, 'time' AS rule, row_id, column_name, raw_value
    FROM staged_deposits UNPIVOT (raw_value FOR column_name IN (
        transaction_created, transaction_updated, registration_date))
    UNION ALL
    SELECT 'staged_trades' AS table_name, 'id' AS rule, row_id, column_name, raw_value
    FROM staged_trades UNPIVOT (raw_value FOR column_name IN (
        position_id, user_id))
    UNION ALL
    SELECT 'staged_trades' AS table_name, 'amount' AS rule, row_id, column_name, raw_value
    FROM staged_trades UNPIVOT (raw_value FOR column_name IN (
        total_investment, investment_real, investment_bonus, total_volume, volume_real, volume_bonus, gross_pnl,
        net_pnl_real, pnl_bonus, total_result, result_real, result_bonus, leverage, commission, overnight,
        custodial, margin_call, dividends))
    UNION ALL
    SELECT 'staged_trades' AS table_name, 'time' AS rule, row_id, column_name, raw_value
    FROM staged_trades UNPIVOT (raw_value FOR column_name IN (
        position_created, position_closed))
)
SELECT
    table_name, row_id, column_name, raw_value,
    CASE WHEN rule IN ('amount', 'registration') THEN 'row_rejected' ELSE 'set_null' END AS effect
FROM cells
WHERE CASE rule
    WHEN 'id' THEN {{whole_number: raw_value}} IS NULL
    WHEN 'amount' THEN {{dollar_amount: raw_value}} IS NULL
    WHEN 'registration' THEN {{zoneless_time: raw_value}} IS NULL
    ELSE {{utc_time: raw_value}} IS NULL
END
