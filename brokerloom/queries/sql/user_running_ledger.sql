-- Each customer's statement.
WITH entries AS (
    SELECT
        user_id, kind, transaction_id AS entry_id, transaction_created AS entry_time,
        coalesce(paid_in, -paid_out) AS amount
    FROM {{movements}}
    UNION
    SELECT user_id, 'trade', position_id, position_closed, net_pnl_real FROM trades
)
SELECT
    user_id, row_number() OVER so_far AS entry_no, kind, entry_id, entry_time, amount,
    (sum(amount::DECIMAL(38, 6)) OVER so_far)::DOUBLE AS running_balance
FROM entries
WHERE user_id IS NOT NULL AND entry_time IS NOT NULL AND amount IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY entry_time, kind, entry_id, amount)
