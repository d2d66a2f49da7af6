-- The affiliate directory.
SELECT * EXCLUDE (page_id, record_no) FROM {{directory_records}}
