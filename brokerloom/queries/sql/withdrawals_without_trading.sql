-- The payouts with little trading in the seven days before them.
WITH payouts AS (
    SELECT user_id, transaction_created AS withdrawn_at, {{total: paid_out}}::DOUBLE AS withdrawn
    FROM {{movements}}
    WHERE kind = 'withdrawal' AND user_id IS NOT NULL AND transaction_created IS NOT NULL
    GROUP BY ALL
),
looked_back AS (
    SELECT
        *,
        (
            SELECT {{total: paid_in}} FROM {{movements}} m
            WHERE m.user_id = p.user_id AND transaction_created BETWEEN withdrawn_at - INTERVAL 7 DAY AND withdrawn_at
        ) AS paid,
        (
            SELECT {{total: investment_real}} FROM trades t
            WHERE t.user_id = p.user_id AND position_created BETWEEN withdrawn_at - INTERVAL 7 DAY AND withdrawn_at
        ) AS staked
    FROM payouts p
)
SELECT user_id, withdrawn_at, withdrawn, paid::DOUBLE AS deposited, staked::DOUBLE AS invested
FROM looked_back
WHERE paid > 0 AND staked + staked < paid
