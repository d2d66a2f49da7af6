-- The platform's result from each customer in the report period.
SELECT user_id, (-{{sum: gross_pnl}})::DOUBLE AS pnl
FROM trades
WHERE position_created BETWEEN '2025-03-26' AND '2025-05-26'
GROUP BY user_id
