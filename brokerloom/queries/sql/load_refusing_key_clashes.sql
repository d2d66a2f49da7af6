-- What becomes of each staged row under the declared keys, and how often its id is stored afterwards.
WITH customers AS (
    SELECT row_id, batch_no, user_id, lower(email) AS address,
           CASE WHEN NOT sound THEN 'bad_value'
                WHEN user_id IS NULL THEN 'missing_id'
                WHEN row_number() OVER (PARTITION BY user_id, sound ORDER BY batch_no DESC, row_id DESC) > 1
                THEN 'superseded' END AS reason
    FROM {{typed_users: staged_users}}
), user_outcomes AS (
    SELECT 'users' AS table_name, row_id, c.user_id AS record_id, coalesce(reason, CASE
        WHEN address != '' AND address IS DISTINCT FROM lower(u.email) AND (
            address IN (SELECT lower(email) FROM users)
            OR row_number() OVER (PARTITION BY address, reason ORDER BY batch_no, row_id) > 1
        ) THEN 'duplicate_email' ELSE 'loaded' END) AS outcome
    FROM customers c LEFT JOIN users u ON u.user_id = c.user_id
), known AS (
    SELECT user_id FROM users UNION SELECT record_id FROM user_outcomes WHERE outcome = 'loaded'
), given AS (
    SELECT 'deposits' AS table_name, transaction_id AS record_id FROM deposits
    UNION ALL
    SELECT 'trades', position_id FROM trades
), facts AS (
    SELECT *, CASE WHEN NOT sound THEN 'bad_value'
                   WHEN record_id IS NULL OR user_id IS NULL THEN 'missing_id'
                   WHEN table_name = 'trades' AND user_id NOT IN (FROM known) THEN 'unknown_user' END AS reason
    FROM (
        SELECT 'deposits' AS table_name, row_id, batch_no, transaction_id AS record_id, user_id, sound
        FROM {{typed_deposits: staged_deposits}}
        UNION ALL
        SELECT 'trades', row_id, batch_no, position_id, user_id, sound FROM {{typed_trades: staged_trades}}
    )
), fact_outcomes AS (
    SELECT table_name, row_id, record_id, coalesce(reason, CASE
        WHEN is_given OR row_number() OVER (PARTITION BY table_name, record_id, reason ORDER BY batch_no, row_id) > 1
        THEN 'duplicate_key' ELSE 'loaded' END) AS outcome
    FROM facts LEFT JOIN (SELECT DISTINCT *, true AS is_given FROM given) USING (table_name, record_id)
), afterwards AS (
    SELECT table_name, record_id, count(*) AS n
    FROM (
        FROM given
        UNION ALL SELECT 'users', user_id FROM known
        UNION ALL SELECT table_name, record_id FROM fact_outcomes WHERE outcome = 'loaded'
    )
    GROUP BY ALL
)
SELECT table_name, row_id, record_id, outcome, coalesce(n, 0) AS stored_rows
FROM (FROM user_outcomes UNION ALL FROM fact_outcomes) LEFT JOIN afterwards USING (table_name, record_id)
