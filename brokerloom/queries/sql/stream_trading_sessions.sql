-- Trading sessions, split at pauses of more than 30 minutes.
WITH marked AS (
    SELECT *, position_created > lag(position_created) OVER in_order + INTERVAL 30 MINUTE AS is_new
    FROM trades
    WHERE user_id IS NOT NULL AND position_created IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY position_created)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY position_created) AS session_no
    FROM marked
)
SELECT
    user_id, min(position_created) AS session_start, max(position_created) AS session_end,
    count(*) AS trade_count, {{total: total_investment}}::DOUBLE AS invested,
    {{total: net_pnl_real}}::DOUBLE AS net_pnl_real
FROM numbered
GROUP BY user_id, session_no
