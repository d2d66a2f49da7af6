-- The users table after an upsert of balances and counters alone.
WITH feed AS (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS registered) FROM staged_users),
winners AS (
    SELECT user_id, balance, training_balance, pnl, deposits, withdrawals, deposits_count
    FROM {{typed_users: feed}}
    WHERE sound AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_no DESC, row_id DESC) = 1
),
kept AS (SELECT * EXCLUDE (balance, training_balance, pnl, deposits, withdrawals, deposits_count) FROM users)
SELECT * FROM users WHERE user_id NOT IN (SELECT user_id FROM winners)
UNION ALL BY NAME
SELECT * FROM winners LEFT JOIN kept USING (user_id)
