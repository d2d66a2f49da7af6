-- Each affiliate's last directory record.
SELECT * FROM {{directory_records}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY page_id DESC, record_no DESC) = 1
