-- The facts without a customer record.
SELECT
    table_name, user_id, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
    {{sum: amount}}::DOUBLE AS amount_sum
FROM (
    SELECT 'deposits' AS table_name, user_id, transaction_created AS time, transaction_amount AS amount FROM deposits
    UNION ALL
    SELECT 'trades', user_id, position_created, total_investment FROM trades
) f
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = f.user_id)
GROUP BY ALL
