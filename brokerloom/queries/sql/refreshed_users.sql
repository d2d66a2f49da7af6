-- The users table that a full refresh stores.
WITH ingested AS (SELECT NULL AS row_id, NULL AS batch_no, * FROM {{ingest_user_exports}})
SELECT * EXCLUDE (row_id, batch_no, sound) FROM {{typed_users: ingested}} WHERE sound
