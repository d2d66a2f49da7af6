-- Winners and losers by the result inside each horizon.
SELECT
    user_id, if(result > 0, 'Ganhadores ', 'Perdedores ') || horizon || ' Dias' AS segment,
    trade_count, result::DOUBLE AS net_pnl_real
FROM (
    SELECT user_id, horizon, count(*) AS trade_count, {{sum: net_pnl_real}} AS result
    FROM (SELECT *, unnest([7, 15, 30]) AS horizon FROM trades)
    WHERE position_created BETWEEN TIMESTAMP '2025-05-31' - to_days(horizon) AND TIMESTAMP '2025-05-31'
    GROUP BY ALL
)
WHERE result <> 0 AND user_id IN (SELECT user_id FROM {{user_features}} WHERE deposit_count > 1)
