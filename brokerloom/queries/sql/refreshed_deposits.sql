-- The deposits table that a full refresh stores.
WITH ingested AS (SELECT NULL AS row_id, NULL AS batch_no, * FROM {{ingest_deposit_exports}})
SELECT * EXCLUDE (row_id, batch_no, sound) FROM {{typed_deposits: ingested}} WHERE sound
