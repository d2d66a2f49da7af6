-- The daily dashboard.
WITH joined AS (SELECT registered::DATE AS day, count(*) AS customers FROM users GROUP BY day),
converted AS (
    SELECT day, count(*) AS depositors
    FROM (
        SELECT min(transaction_created)::DATE AS day FROM {{movements}}
        WHERE kind = 'deposit' AND user_id IS NOT NULL GROUP BY user_id
    )
    GROUP BY day
),
cash AS (
    SELECT transaction_created::DATE AS day, {{sum: paid_in}} AS paid_in, {{sum: paid_out}} AS paid_out
    FROM {{movements}} GROUP BY day
),
trading AS (
    SELECT
        position_created::DATE AS day, count(*) AS positions, count(DISTINCT user_id) AS accounts,
        -{{sum: gross_pnl}} AS result
    FROM trades GROUP BY day
)
SELECT
    day AS event_date, coalesce(customers, 0) AS registrations, coalesce(depositors, 0) AS first_depositors,
    coalesce(paid_in, 0)::DOUBLE AS total_deposited, coalesce(paid_out, 0)::DOUBLE AS total_withdrawn,
    coalesce(positions, 0) AS trade_count, coalesce(accounts, 0) AS traders, coalesce(result, 0)::DOUBLE AS pnl,
    (sum(coalesce(result, 0)) OVER (ORDER BY day ROWS 6 PRECEDING))::DOUBLE AS pnl_7_days
FROM {{days: DATE '2024-08-01', DATE '2025-05-31'}}
LEFT JOIN joined USING (day)
LEFT JOIN converted USING (day)
LEFT JOIN cash USING (day)
LEFT JOIN trading USING (day)
