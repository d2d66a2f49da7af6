-- The winner and loser labels with the figures behind them.
SELECT user_id, segment, deposit_count, last_trade, net_pnl_real
FROM {{segments_as_of: TIMESTAMP '2025-05-31'}} JOIN {{user_features}} USING (user_id)
WHERE segment_table <> 'new_users'
