-- The customers with a trade and a cash movement in the report period.
SELECT *
FROM (SELECT user_id, aff AS affiliate_id, registered, email FROM users)
JOIN {{cashflow_by_user}} USING (user_id)
JOIN {{pnl_by_user}} USING (user_id)
ORDER BY total_deposited NULLS FIRST, user_id
