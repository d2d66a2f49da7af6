-- The positions opened in the 48 hours after each deposit.
SELECT
    transaction_id, m.user_id, transaction_created,
    count(DISTINCT position_id) AS positions, min(position_created) AS first_trade
FROM {{movements}} m
LEFT JOIN trades t ON t.user_id = m.user_id
    AND position_created BETWEEN transaction_created AND transaction_created + INTERVAL 48 HOUR
WHERE kind = 'deposit' AND m.user_id IS NOT NULL AND transaction_created IS NOT NULL
GROUP BY ALL
