-- Each customer's lifetime figures at a moment.
SELECT
    user_id, registered, training_balance,
    coalesce(paid, 0) AS deposit_count, coalesce(paid_in, 0)::DOUBLE AS total_deposited,
    coalesce(drawn, 0) AS withdrawal_count, coalesce(paid_out, 0)::DOUBLE AS total_withdrawn,
    coalesce(traded, 0) AS trade_count, last_trade, result::DOUBLE AS net_pnl_real
FROM users
LEFT JOIN (
    SELECT
        user_id, count(*) FILTER (kind = 'deposit') AS paid, {{sum: paid_in}} AS paid_in,
        count(*) FILTER (kind = 'withdrawal') AS drawn, {{sum: paid_out}} AS paid_out
    FROM {{movements}} WHERE transaction_created <= %1 GROUP BY user_id
) USING (user_id)
LEFT JOIN (
    SELECT user_id, count(*) AS traded, max(position_created) AS last_trade, {{sum: net_pnl_real}} AS result
    FROM trades WHERE position_created <= %1 GROUP BY user_id
) USING (user_id)
