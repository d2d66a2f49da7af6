-- Each affiliate's monthly results according to the warehouse.
WITH events AS (
    SELECT user_id, registered AS time, true AS is_registration FROM users
    UNION ALL BY NAME
    SELECT user_id, min(transaction_created) AS time, true AS is_first
    FROM {{movements}} WHERE kind = 'deposit' GROUP BY user_id
    UNION ALL BY NAME
    SELECT user_id, transaction_created AS time, kind, paid_in, paid_out FROM {{movements}}
    UNION ALL BY NAME
    SELECT user_id, position_created AS time, gross_pnl FROM trades
)
SELECT
    {{affiliate_month: time}} AS month, aff AS affiliate_id, count(is_registration) AS registrations,
    count(is_first) AS ftd, count(*) FILTER (kind = 'deposit') AS deposit_count,
    {{total: paid_in}}::DOUBLE AS deposit_sum, ({{total: paid_in}} - {{total: paid_out}})::DOUBLE AS in_out,
    (-{{total: gross_pnl}})::DOUBLE AS pnl
FROM events JOIN users USING (user_id)
WHERE aff IS NOT NULL AND month BETWEEN '2024-10' AND '2025-05'
GROUP BY month, aff
