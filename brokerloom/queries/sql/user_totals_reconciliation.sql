-- The counters in users that disagree with the facts.
WITH counters AS (
    SELECT
        user_id,
        unnest(['deposits_count', 'deposits', 'withdrawals', 'pnl']) AS measure,
        unnest([u.deposits_count, u.deposits, u.withdrawals, u.pnl])::DECIMAL(38, 6) AS stated
    FROM users u
),
facts AS (
    SELECT user_id, 'deposits_count' AS measure, 1 AS amount FROM {{movements}} WHERE kind = 'deposit'
    UNION ALL SELECT user_id, 'deposits', paid_in FROM {{movements}}
    UNION ALL SELECT user_id, 'withdrawals', paid_out FROM {{movements}}
    UNION ALL SELECT user_id, 'pnl', net_pnl_real FROM trades
)
SELECT
    user_id, measure, stated::DOUBLE AS reported, {{total: amount}}::DOUBLE AS computed,
    (stated - {{total: amount}})::DOUBLE AS difference
FROM counters LEFT JOIN facts USING (user_id, measure)
GROUP BY user_id, measure, stated
HAVING stated IS NULL OR abs(stated - {{total: amount}}) >= 0.01
