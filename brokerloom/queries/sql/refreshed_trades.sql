-- The trades table that a full refresh stores.
WITH ingested AS (SELECT NULL AS row_id, NULL AS batch_no, * FROM {{ingest_trade_exports}})
SELECT * EXCLUDE (row_id, batch_no, sound) FROM {{typed_trades: ingested}} WHERE sound
