-- The trades that follow each funding.
WITH fundings AS (
    SELECT user_id, transaction_created AS funded_at, {{total: paid_in}}::DOUBLE AS deposited
    FROM {{movements}}
    WHERE kind = 'deposit' AND user_id IS NOT NULL AND transaction_created IS NOT NULL
    GROUP BY ALL
),
funded AS (
    SELECT t.*, f.funded_at
    FROM trades t ASOF JOIN fundings f ON f.user_id = t.user_id AND t.position_created >= f.funded_at
)
SELECT
    user_id, funded_at, deposited, count(position_created) AS trade_count, min(position_created) AS first_trade,
    {{total: total_investment}}::DOUBLE AS invested, {{total: net_pnl_real}}::DOUBLE AS net_pnl_real
FROM fundings LEFT JOIN funded USING (user_id, funded_at)
GROUP BY user_id, funded_at, deposited
