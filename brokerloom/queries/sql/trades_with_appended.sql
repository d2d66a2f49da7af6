-- The trades table after appending the staged trades of the customers in a table.
SELECT * FROM trades
UNION ALL
SELECT * EXCLUDE (row_id, batch_no) FROM {{storable_trades}} WHERE user_id IN (SELECT user_id FROM %1)
