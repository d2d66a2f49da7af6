-- The stream ends with the same table as the batch upsert.
SELECT * FROM {{upsert_users}}
