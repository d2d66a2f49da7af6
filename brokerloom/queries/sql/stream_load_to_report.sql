-- The depositor report up to the last staged day, after every staged row is loaded.
WITH merged_users AS {{upsert_users}},
cash AS (
    SELECT
        user_id,
        count(*) FILTER (kind = 'deposit') AS deposit_count,
        {{sum: if(kind = 'deposit', transaction_amount, 0)}}::DOUBLE AS total_deposited,
        count(*) FILTER (kind = 'withdrawal') AS withdrawal_count,
        {{sum: if(kind = 'withdrawal', transaction_amount, 0)}}::DOUBLE AS total_withdrawn
    FROM (SELECT *, lower(transaction_type) AS kind FROM {{append_deposits}})
    WHERE transaction_created BETWEEN '2025-03-26' AND '2025-06-11'
    GROUP BY user_id
), results AS (
    SELECT user_id, (-{{sum: gross_pnl}})::DOUBLE AS pnl
    FROM {{trades_with_appended: merged_users}}
    WHERE position_created BETWEEN '2025-03-26' AND '2025-06-11'
    GROUP BY user_id
)
SELECT *
FROM (SELECT user_id, aff AS affiliate_id, registered, email FROM merged_users)
JOIN cash USING (user_id)
JOIN results USING (user_id)
ORDER BY total_deposited NULLS FIRST, user_id
