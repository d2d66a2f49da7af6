-- The customers without a deposit.
SELECT
    user_id, email, aff, registered, training_balance,
    (SELECT count(*) FROM deposits d WHERE d.user_id = u.user_id) AS other_movements
FROM users u
WHERE NOT EXISTS (SELECT 1 FROM {{movements}} m WHERE m.user_id = u.user_id AND kind = 'deposit')
