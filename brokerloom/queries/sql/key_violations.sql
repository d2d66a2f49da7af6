-- Repeated keys, shared emails and facts without a user id.
WITH keyed AS (
    SELECT 'users' AS table_name, user_id AS id, user_id FROM users
    UNION ALL
    SELECT 'deposits', transaction_id, user_id FROM deposits
    UNION ALL
    SELECT 'trades', position_id, user_id FROM trades
)
SELECT table_name, 'duplicate_key' AS violation, id::VARCHAR AS key_value, count(*) AS row_count
FROM keyed GROUP BY table_name, id HAVING count(*) > 1
UNION ALL
SELECT table_name, 'null_user_id', id::VARCHAR, count(*) FROM keyed WHERE user_id IS NULL GROUP BY table_name, id
UNION ALL
SELECT 'users', 'duplicate_email', lower(email), count(*) FROM users GROUP BY lower(email) HAVING count(email) > 1
