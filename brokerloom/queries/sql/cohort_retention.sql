-- Monthly registration cohorts over time.
WITH members AS (SELECT user_id, date_trunc('month', registered) AS start FROM users WHERE registered IS NOT NULL),
grid AS (
    SELECT start, cohort_size, unnest(generate_series(start, TIMESTAMP '2025-05-01', INTERVAL 1 MONTH)) AS month
    FROM (SELECT start, count(*) AS cohort_size FROM members GROUP BY start)
),
trading AS (
    SELECT start, date_trunc('month', position_created) AS month, count(DISTINCT user_id) AS traders
    FROM members JOIN trades USING (user_id) GROUP BY ALL
),
cash AS (
    SELECT start, date_trunc('month', transaction_created) AS month, {{total: paid_in}} - {{total: paid_out}} AS net
    FROM members JOIN {{movements}} USING (user_id) GROUP BY ALL
)
SELECT
    strftime(start, '%Y-%m') AS cohort, date_diff('month', start, month)::INTEGER AS months_since, cohort_size,
    coalesce(traders, 0) AS active_traders, coalesce(traders, 0) / cohort_size AS retention,
    coalesce(net, 0)::DOUBLE AS net_deposits,
    (sum(coalesce(net, 0)) OVER (PARTITION BY start ORDER BY month))::DOUBLE / cohort_size AS value_per_user
FROM grid LEFT JOIN trading USING (start, month) LEFT JOIN cash USING (start, month)
