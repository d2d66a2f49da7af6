-- The log of loading the staged batches in order.
WITH arrivals AS (
    SELECT user_id, min(batch_no) AS batch_no
    FROM {{storable_users}}
    WHERE user_id NOT IN (SELECT user_id FROM users)
    GROUP BY user_id
),
verdicts AS (
    SELECT batch_no, 'users' AS table_name, sound AND user_id IS NOT NULL AS accepted
    FROM {{typed_users: staged_users}}
    UNION ALL
    SELECT batch_no, 'deposits', sound AND transaction_id IS NOT NULL AND user_id IS NOT NULL
    FROM {{typed_deposits: staged_deposits}}
    UNION ALL
    SELECT t.batch_no, 'trades', sound AND position_id IS NOT NULL
        AND (u.user_id IS NOT NULL OR coalesce(a.batch_no <= t.batch_no, false))
    FROM {{typed_trades: staged_trades}} t
    LEFT JOIN users u ON u.user_id = t.user_id
    LEFT JOIN arrivals a ON a.user_id = t.user_id
),
counts AS (
    SELECT
        batch_no, table_name, count(*) AS staged_rows,
        count(*) FILTER (NOT accepted) AS rejected_rows, count(*) FILTER (accepted) AS accepted_rows
    FROM verdicts
    GROUP BY ALL
)
SELECT *, CAST(CASE table_name
    WHEN 'users' THEN (SELECT count(*) FROM users) + (SELECT count(*) FROM arrivals a WHERE a.batch_no <= c.batch_no)
    WHEN 'deposits' THEN (SELECT count(*) FROM deposits) + sum(accepted_rows) OVER so_far
    ELSE (SELECT count(*) FROM trades) + sum(accepted_rows) OVER so_far
END AS BIGINT) AS table_rows
FROM counts c
WINDOW so_far AS (PARTITION BY table_name ORDER BY batch_no)
