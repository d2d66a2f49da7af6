-- Every trader's lifetime figures.
SELECT
    user_id, count(*) AS trade_count, max(position_created) AS last_trade,
    {{sum: net_pnl_real}}::DOUBLE AS net_pnl_real
FROM trades
WHERE position_created <= '2025-05-31'
GROUP BY user_id
