-- The stream ends with the same trades as a full refresh.
SELECT * FROM {{refreshed_trades}}
