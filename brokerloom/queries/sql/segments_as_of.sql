-- All nine labels at a moment.
WITH features AS {{features_as_of: %1}}
SELECT
    user_id,
    if(net_pnl_real > 0, 'Ganhadores ', 'Perdedores ') || horizon || ' Dias' AS segment,
    if(net_pnl_real > 0, 'winners', 'losers') AS segment_table
FROM (SELECT *, unnest([7, 15, 30]) AS horizon FROM features)
WHERE deposit_count > 1 AND net_pnl_real <> 0 AND last_trade >= %1 - to_days(horizon)
UNION ALL
SELECT user_id, 'Novo - Últimas 24h', 'new_users'
FROM features
WHERE registered BETWEEN %1 - INTERVAL 48 HOUR AND %1
UNION ALL
SELECT user_id, if(training_balance > 10000, 'Novo - Ganhando na Demo', 'Novo - Perdendo na Demo'), 'new_users'
FROM features
WHERE registered BETWEEN %1 - INTERVAL 6 DAY AND %1 AND deposit_count = 0 AND training_balance <> 10000
