-- The steps that new customers reach within 30 days.
WITH paid AS (SELECT user_id, transaction_created AS time FROM {{movements}} WHERE kind = 'deposit'),
customers AS (SELECT *, registered + INTERVAL 30 DAY AS deadline FROM users WHERE registered IS NOT NULL),
funded AS (
    SELECT *, (
        SELECT min(time) FROM paid p WHERE p.user_id = c.user_id AND time BETWEEN registered AND deadline
    ) AS first_deposit
    FROM customers c
),
active AS (
    SELECT *, (
        SELECT min(position_created) FROM trades t
        WHERE t.user_id = f.user_id AND position_created BETWEEN first_deposit AND deadline
    ) AS first_trade
    FROM funded f
),
returned AS (
    SELECT *, (
        SELECT min(time) FROM paid p WHERE p.user_id = a.user_id AND time > first_trade AND time <= deadline
    ) AS next_deposit
    FROM active a
)
SELECT
    strftime(registered, '%Y-%m') AS cohort, aff_model, count(*) AS registered_users,
    count(first_deposit) AS deposited, count(first_trade) AS traded, count(next_deposit) AS redeposited
FROM returned
GROUP BY ALL
